WITH facts AS ({result_facts})
SELECT team_name, strftime(games_date, '%Y-%m-%d') AS label, CAST(sum(team_score) AS BIGINT) AS value
FROM facts GROUP BY team_name, games_date
UNION ALL
SELECT team_name, 'summa', CAST(sum(team_score) AS BIGINT) FROM facts GROUP BY team_name
