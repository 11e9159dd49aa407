WITH gs AS ({game_scores}),
days AS (SELECT team_name, games_date, sum(_score) AS p FROM gs GROUP BY team_name, games_date)
SELECT team_name, games_date,
       CAST(count(*) OVER w AS INTEGER) AS days_counted, CAST(sum(p) OVER w AS DECIMAL(18,2)) AS form_points,
       CAST(sum(p) OVER (PARTITION BY team_name) AS DECIMAL(18,2)) AS season_total
FROM days WINDOW w AS (PARTITION BY team_name ORDER BY games_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
