WITH RECURSIVE links AS (
  SELECT a.id AS s, b.id AS d FROM teams a JOIN teams b ON a.name = b.name AND a.id <> b.id
  UNION
  SELECT p1.team_id, p2.team_id
  FROM players p1 JOIN players p2 ON p1.player_id = p2.player_id AND p1.team_id <> p2.team_id
  WHERE p1.team_id IN (SELECT id FROM teams) AND p2.team_id IN (SELECT id FROM teams)
),
reach(id, r) AS (
  SELECT id, id FROM teams
  UNION
  SELECT reach.id, links.d FROM reach JOIN links ON links.s = reach.r
),
g AS (SELECT id, min(r) AS group_id FROM reach GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
