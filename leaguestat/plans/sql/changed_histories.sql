WITH p AS ({parse_history_responses}),
good AS (
  SELECT player_id, fetched_at, array_to_string(tournaments, ',') AS new_text FROM p WHERE ok
),
best AS (
  SELECT player_id, arg_max(new_text, (fetched_at, new_text)) AS new_text, max(fetched_at) AS fetched_at
  FROM good GROUP BY player_id
)
SELECT pl.id, pl.player_id, pl.tournaments AS old_tournaments, b.new_text AS new_tournaments, b.fetched_at
FROM players pl JOIN best b ON b.player_id = pl.player_id
WHERE pl.tournaments IS DISTINCT FROM b.new_text
