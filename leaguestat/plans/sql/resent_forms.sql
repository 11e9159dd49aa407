WITH r AS ({ingest_result_submissions}),
f AS (
  SELECT submission_id, game_date, list(coalesce(team_id::VARCHAR, '') || ':' || coalesce(team_score::VARCHAR, '-') ORDER BY team_id) AS game,
         count(*) AS n_teams
  FROM r GROUP BY submission_id, game_date
),
g AS (SELECT *, min(submission_id) OVER (PARTITION BY game_date, game) AS first_submission_id FROM f)
SELECT submission_id, first_submission_id, game_date, n_teams FROM g WHERE submission_id > first_submission_id
