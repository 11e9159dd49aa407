WITH p AS ({parse_history_responses}),
good AS (
  SELECT player_id, fetched_at, array_to_string(tournaments, ',') AS new_text FROM p WHERE ok
),
best AS (
  SELECT player_id, arg_max(new_text, (fetched_at, new_text)) AS new_text, max(fetched_at) AS fetched_at
  FROM good GROUP BY player_id
)
SELECT pl.id, pl.fio, pl.player_id, pl.team_id,
       CASE WHEN b.player_id IS NOT NULL THEN b.new_text ELSE pl.tournaments END AS tournaments,
       b.player_id IS NOT NULL AND pl.tournaments IS DISTINCT FROM b.new_text AS changed
FROM players pl LEFT JOIN best b ON b.player_id = pl.player_id
