WITH lb AS ({leaderboard})
SELECT CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS place, team_name, _sum_, _sum_minus_2 FROM lb
