WITH h AS ({held_tournaments}),
t AS ({player_tournament_pairs}),
d AS (SELECT tournament_id, arg_min(date, (url, row_pos)) AS date FROM h WHERE tournament_id IS NOT NULL GROUP BY tournament_id)
SELECT t.id, CAST(date_trunc('month', d.date) AS DATE) AS month, count(*) AS n_tournaments
FROM t LEFT JOIN d ON d.tournament_id::VARCHAR = t.tournament GROUP BY 1, 2
