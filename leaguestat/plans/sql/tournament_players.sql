WITH tok AS (
  SELECT DISTINCT id, player_id, unnest(string_split(tournaments, ',')) AS t
  FROM players WHERE tournaments IS NOT NULL AND tournaments <> ''
)
SELECT t AS tournament, count(*) AS n_players, count(DISTINCT player_id) AS n_rating_ids FROM tok GROUP BY t
