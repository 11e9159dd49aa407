WITH gs AS ({game_scores}),
st AS ({season_totals}),
dw AS ({drop_worst_totals}),
cells AS (
  SELECT team_name, strftime(games_date, '%Y-%m-%d') AS label, CAST(sum(_score) AS DECIMAL(18,2)) AS value
  FROM (SELECT DISTINCT team_name, games_date, team_score, game_type, _score FROM gs) d
  GROUP BY team_name, games_date
)
SELECT * FROM cells
UNION ALL SELECT team_name, '_sum_', CAST(sum(_sum_) AS DECIMAL(18,2)) FROM st GROUP BY team_name
UNION ALL SELECT team_name, '_sum_minus_2', CAST(sum(_sum_minus_2) AS DECIMAL(18,2)) FROM dw GROUP BY team_name
