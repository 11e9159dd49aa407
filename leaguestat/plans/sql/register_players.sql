WITH names AS (SELECT name, min(id) AS team_id FROM teams GROUP BY name),
ok AS (
  SELECT r.seq, r.fio, r.player_id, n.team_id
  FROM player_requests r JOIN names n ON n.name = r.team_name
  WHERE r.fio IS NOT NULL AND r.player_id IS NOT NULL
)
SELECT seq, (SELECT coalesce(max(id), 0) FROM players) + row_number() OVER (ORDER BY seq) AS id,
       fio, player_id, team_id, CAST(NULL AS VARCHAR) AS tournaments
FROM ok
