SELECT r.game_id, r.game_type, r.team_id, r.team_score,
       CASE WHEN t.id IS NULL AND g.id IS NULL THEN 'both' WHEN t.id IS NULL THEN 'unknown_team' ELSE 'unknown_game' END AS reason
FROM game_result r LEFT JOIN teams t ON t.id = r.team_id LEFT JOIN games g ON g.id = r.game_id
WHERE t.id IS NULL OR g.id IS NULL
