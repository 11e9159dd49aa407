SELECT id, player_id,
       CAST(CASE WHEN tournaments IS NULL OR tournaments = '' THEN 0 ELSE len(string_split(tournaments, ',')) END AS BIGINT) AS n_tokens,
       CAST(CASE WHEN tournaments IS NULL OR tournaments = '' THEN 0 ELSE len(list_distinct(string_split(tournaments, ','))) END AS BIGINT) AS n_distinct
FROM players
