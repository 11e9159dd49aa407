WITH gs AS ({game_scores}),
d AS (SELECT team_name, games_date, team_score, game_type, _score, count(*) AS n FROM gs GROUP BY ALL)
SELECT team_name, games_date, CAST(sum(n - 1) AS BIGINT) AS n_extra, CAST(sum(_score) AS DECIMAL(18,2)) AS shown_points,
       CAST(sum(_score * (n - 1)) AS DECIMAL(18,2)) AS extra_points
FROM d GROUP BY team_name, games_date HAVING sum(n - 1) > 0
