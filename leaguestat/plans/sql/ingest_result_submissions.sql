WITH ns AS ({normalize_scores}),
rej AS ({submission_rejects}),
names AS (SELECT name, max(id) AS team_id FROM teams GROUP BY name),
base AS (SELECT coalesce(max(id), 0) AS b FROM games)
SELECT s.submission_id, (SELECT b FROM base) + CASE WHEN s.submission_id >= 0 THEN 2 * s.submission_id + 1 ELSE -2 * s.submission_id END AS game_id,
       CAST(s.submitted_on - INTERVAL 1 DAY AS DATE) AS game_date, 'ЧГК' AS game_type,
       n.team_id, ns.team_name, ns.team_score
FROM result_submissions s
JOIN ns ON ns.submission_id = s.submission_id
JOIN names n ON n.name = ns.team_name
WHERE s.submission_id NOT IN (SELECT submission_id FROM rej)
  AND regexp_full_match(ns.team_name, '[a-zA-Zа-яА-ЯёЁ0-9 _\-,]+')
