WITH ns AS ({normalize_scores}),
vn AS ({valid_team_names}),
names AS (SELECT name, max(id) AS team_id FROM teams GROUP BY name),
bad_payload AS (
  SELECT submission_id FROM result_submissions
  WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT'
  UNION
  SELECT s.submission_id FROM result_submissions s,
       json_each(CASE WHEN CASE WHEN json_valid(s.payload) THEN json_type(s.payload) END = 'OBJECT' THEN s.payload END) e
  WHERE e.type <> 'VARCHAR'
),
kept AS (
  SELECT ns.submission_id, ns.team_name, ns.valid, n.team_id
  FROM ns JOIN vn ON vn.submission_id = ns.submission_id AND vn.team_name = ns.team_name AND vn.name_ok
  LEFT JOIN names n ON n.name = ns.team_name
  WHERE ns.submission_id NOT IN (SELECT submission_id FROM bad_payload)
),
verdict AS (
  SELECT submission_id,
         CASE WHEN bool_or(team_id IS NULL) THEN 'unknown_team' WHEN bool_or(NOT valid) THEN 'bad_score' END AS reason
  FROM kept GROUP BY submission_id
)
SELECT s.submission_id, s.submitted_on, 'bad_payload' AS reason
FROM result_submissions s WHERE s.submission_id IN (SELECT submission_id FROM bad_payload)
UNION ALL
SELECT s.submission_id, s.submitted_on, v.reason
FROM result_submissions s JOIN verdict v ON v.submission_id = s.submission_id WHERE v.reason IS NOT NULL
