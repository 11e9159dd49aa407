SELECT seq, (SELECT coalesce(max(id), 0) FROM teams) + row_number() OVER (ORDER BY seq) AS id, team_name AS name
FROM team_requests WHERE team_name IS NOT NULL
