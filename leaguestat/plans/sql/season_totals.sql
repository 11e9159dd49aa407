WITH gs AS ({game_scores})
SELECT team_name, game_type, CAST(sum(_score) AS DECIMAL(18,2)) AS _sum_ FROM gs GROUP BY team_name, game_type
