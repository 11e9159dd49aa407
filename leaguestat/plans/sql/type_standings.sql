WITH gs AS ({game_scores}),
rows_of AS (SELECT game_type AS type_of, * FROM gs),
cells AS (
  SELECT type_of, team_name, strftime(games_date, '%Y-%m-%d') AS label, CAST(sum(_score) AS DECIMAL(18,2)) AS value
  FROM (SELECT DISTINCT type_of, team_name, games_date, team_score, game_type, _score FROM rows_of) d
  GROUP BY type_of, team_name, games_date
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY type_of, team_name, game_type ORDER BY _score) AS worst,
         count(*) OVER (PARTITION BY type_of, team_name, game_type) AS n
  FROM rows_of
)
SELECT type_of AS game_type, team_name, label, value FROM cells
UNION ALL SELECT type_of AS game_type, team_name, '_sum_', CAST(sum(_score) AS DECIMAL(18,2)) FROM numbered GROUP BY type_of, team_name
UNION ALL SELECT type_of AS game_type, team_name, '_sum_minus_2', CAST(sum(_score) FILTER (n > 2 AND worst > 2) AS DECIMAL(18,2))
FROM numbered GROUP BY type_of, team_name
