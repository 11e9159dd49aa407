WITH gs AS ({game_scores}),
rows_of AS (
  SELECT s.season_id, s.name AS season_name, gs.* FROM gs JOIN seasons s ON gs.games_date BETWEEN s.first_day AND s.last_day
),
cells AS (
  SELECT season_id, season_name, team_name, strftime(games_date, '%Y-%m-%d') AS label, CAST(sum(_score) AS DECIMAL(18,2)) AS value
  FROM (SELECT DISTINCT season_id, season_name, team_name, games_date, team_score, game_type, _score FROM rows_of) d
  GROUP BY season_id, season_name, team_name, games_date
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season_id, season_name, team_name, game_type ORDER BY _score) AS worst,
         count(*) OVER (PARTITION BY season_id, season_name, team_name, game_type) AS n
  FROM rows_of
)
SELECT season_id, season_name, team_name, label, value FROM cells
UNION ALL SELECT season_id, season_name, team_name, '_sum_', CAST(sum(_score) AS DECIMAL(18,2)) FROM numbered GROUP BY season_id, season_name, team_name
UNION ALL SELECT season_id, season_name, team_name, '_sum_minus_2', CAST(sum(_score) FILTER (n > 2 AND worst > 2) AS DECIMAL(18,2))
FROM numbered GROUP BY season_id, season_name, team_name
