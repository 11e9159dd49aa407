WITH e AS (
  SELECT id, player_id, unnest(string_split(tournaments, ',')) AS t,
         unnest(generate_series(1, len(string_split(tournaments, ',')))) AS pos
  FROM players WHERE tournaments IS NOT NULL AND tournaments <> ''
)
SELECT id, player_id, t AS tournament, CAST(min(pos) AS INTEGER) AS first_pos, CAST(count(*) AS INTEGER) AS occurrences
FROM e GROUP BY id, player_id, t
