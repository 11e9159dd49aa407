WITH facts AS ({result_facts}),
ranked AS (
  SELECT games_date, game_type, team_name, team_score,
         rank() OVER (PARTITION BY games_date, game_type ORDER BY team_score DESC) AS r
  FROM facts WHERE team_score IS NOT NULL
)
SELECT games_date, game_type, team_name, team_score, CAST(r AS INTEGER) AS pos2 FROM ranked
UNION ALL
SELECT games_date, game_type, team_name, team_score, -1 FROM facts WHERE team_score IS NULL
