WITH p AS ({parse_history_responses})
SELECT player_id, fetched_at, status,
       coalesce(reason, 'unknown_player') AS reason
FROM p
WHERE reason IS NOT NULL OR player_id NOT IN (SELECT player_id FROM players)
