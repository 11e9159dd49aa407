WITH facts AS ({result_facts})
SELECT games_date, game_type, team_name, team_score,
       CAST(row_number() OVER (PARTITION BY games_date, game_type ORDER BY team_score DESC, team_name) AS INTEGER) AS pos
FROM facts WHERE team_score IS NOT NULL
UNION ALL
SELECT games_date, game_type, team_name, team_score, -1 FROM facts WHERE team_score IS NULL
