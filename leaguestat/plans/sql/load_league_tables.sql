SELECT 'teams' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id IS NULL OR name IS NULL) AS rows_rejected FROM teams
UNION ALL SELECT 'games', count(*), count(*) FILTER (WHERE id IS NULL OR date IS NULL) FROM games
UNION ALL SELECT 'game_result', count(*), 0 FROM game_result
UNION ALL SELECT 'scores', count(*), 0 FROM scores
UNION ALL SELECT 'players', count(*), count(*) FILTER (WHERE id IS NULL OR fio IS NULL OR player_id IS NULL) FROM players
