WITH cp AS ({clean_packets}),
pk AS (SELECT DISTINCT packet FROM cp),
tok AS (
  SELECT DISTINCT id, team_id, unnest(string_split(tournaments, ',')) AS t
  FROM players WHERE tournaments IS NOT NULL AND tournaments <> ''
)
SELECT pk.packet, tm.id AS team_id, tm.name AS team_name, count(DISTINCT tok.id) AS n_players
FROM tok JOIN pk ON tok.t = pk.packet JOIN teams tm ON tm.id = tok.team_id
GROUP BY pk.packet, tm.id, tm.name
