WITH gs AS ({game_scores}),
g AS (
  SELECT games_date, game_type,
         count(team_score) AS placed, count(*) - count(team_score) AS absent,
         CAST(sum(_score) AS DECIMAL(18,2)) AS paid, count(DISTINCT team_score) AS tie_groups
  FROM gs GROUP BY games_date, game_type
)
SELECT g.games_date, g.game_type, g.placed, g.absent, g.paid,
       CAST(coalesce((SELECT sum(s.score) FROM scores s WHERE s.position BETWEEN 1 AND g.placed), 0) AS BIGINT) AS ladder_paid,
       g.tie_groups
FROM g
