WITH flagged AS (
  SELECT position, score, count(*) OVER (PARTITION BY position) AS dups FROM scores
)
SELECT position, score, 'null' AS problem FROM flagged WHERE position IS NULL OR score IS NULL
UNION ALL SELECT position, score, 'repeated_position' FROM flagged WHERE position IS NOT NULL AND dups > 1
UNION ALL SELECT position, score, 'position_below_1' FROM flagged WHERE position < 1
UNION ALL SELECT position, score, 'negative_points' FROM flagged WHERE score < 0
