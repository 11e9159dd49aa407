SELECT id, date FROM games WHERE id NOT IN (SELECT game_id FROM game_result WHERE game_id IS NOT NULL)
