SELECT DISTINCT player_id, 'https://api.rating.chgk.net/players/' || player_id || '/tournaments' AS url FROM players
