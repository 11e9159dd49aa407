WITH facts AS ({result_facts}),
ranked AS (
  SELECT *,
         rank() OVER (PARTITION BY games_date, game_type ORDER BY team_score DESC) AS first_place,
         count(*) OVER (PARTITION BY games_date, game_type, team_score) AS tie_size
  FROM facts WHERE team_score IS NOT NULL
),
groups AS (
  SELECT DISTINCT games_date, game_type, team_score, first_place, tie_size FROM ranked
),
paid AS (
  SELECT g.games_date, g.game_type, g.team_score,
         (200 * coalesce(sum(s.score), 0) + g.tie_size) // (2 * g.tie_size) AS hundredths
  FROM groups g LEFT JOIN scores s
    ON s.position BETWEEN g.first_place AND g.first_place + g.tie_size - 1
  GROUP BY g.games_date, g.game_type, g.team_score, g.tie_size
)
SELECT r.team_name, r.games_date, r.team_score, r.game_type,
       CAST(p.hundredths / 100.0 AS DECIMAL(18,2)) AS _score
FROM ranked r JOIN paid p
  ON r.games_date = p.games_date AND r.game_type IS NOT DISTINCT FROM p.game_type AND r.team_score = p.team_score
UNION ALL
SELECT team_name, games_date, team_score, game_type, CAST(0 AS DECIMAL(18,2)) FROM facts WHERE team_score IS NULL
