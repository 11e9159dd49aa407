WITH gs AS ({game_scores}),
days AS (SELECT DISTINCT team_name, games_date FROM gs)
SELECT d.team_name, d.games_date,
       CAST(sum(g._score) AS DECIMAL(18,2)) AS running_total, count(*) AS games_so_far
FROM days d JOIN gs g ON g.team_name = d.team_name AND g.games_date <= d.games_date
GROUP BY d.team_name, d.games_date
