SELECT r.game_id, r.team_id, t.name AS team_name, g.date AS games_date, r.team_score, r.game_type
FROM game_result r JOIN teams t ON r.team_id = t.id JOIN games g ON r.game_id = g.id
