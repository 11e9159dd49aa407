WITH h AS ({harvest_tournaments}),
pairs AS (SELECT DISTINCT tournament_id, unnest(string_split(player_id, ';')) AS rid FROM h)
SELECT p.tournament_id, p.rid AS player_id, pl.id
FROM pairs p JOIN players pl ON pl.player_id = p.rid
WHERE pl.tournaments IS NULL OR pl.tournaments = ''
   OR NOT list_contains(string_split(pl.tournaments, ','), CAST(p.tournament_id AS VARCHAR))
