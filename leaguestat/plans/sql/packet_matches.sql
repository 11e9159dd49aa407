WITH cp AS ({clean_packets}),
pk AS (SELECT DISTINCT packet FROM cp),
tok AS (
  SELECT DISTINCT id, player_id, fio, unnest(string_split(tournaments, ',')) AS t
  FROM players WHERE tournaments IS NOT NULL AND tournaments <> ''
)
SELECT pk.packet, tok.id, tok.player_id, tok.fio FROM tok JOIN pk ON tok.t = pk.packet
