WITH new_teams AS ({register_teams}),
enlarged AS (SELECT id, name FROM main.teams UNION ALL SELECT id, name FROM new_teams),
entered AS (
  WITH teams AS (SELECT * FROM enlarged)
  SELECT * FROM ({ingest_result_submissions}) i
)
SELECT * FROM (
  WITH teams AS (SELECT * FROM enlarged),
  games AS (SELECT id, date FROM main.games UNION ALL SELECT DISTINCT game_id, game_date FROM entered),
  game_result AS (
    SELECT game_id, game_type, team_id, team_score FROM main.game_result
    UNION ALL SELECT game_id, game_type, team_id, team_score FROM entered
  )
  SELECT * FROM ({season_standings}) s
) published
