WITH facts AS ({result_facts})
SELECT team_id, team_name, count(team_score) AS played, count(*) - count(team_score) AS absent,
       min(games_date) AS first_date, max(games_date) AS last_date
FROM facts GROUP BY team_id, team_name
