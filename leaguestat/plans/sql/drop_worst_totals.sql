WITH gs AS ({game_scores}),
numbered AS (
  SELECT team_name, game_type, _score,
         row_number() OVER (PARTITION BY team_name, game_type ORDER BY _score DESC) AS rn,
         count(*) OVER (PARTITION BY team_name, game_type) AS n
  FROM gs
)
SELECT team_name, game_type,
       CAST(CASE WHEN max(n) > 2 THEN sum(CASE WHEN rn <= n - 2 THEN _score ELSE 0 END) END AS DECIMAL(18,2)) AS _sum_minus_2
FROM numbered GROUP BY team_name, game_type
