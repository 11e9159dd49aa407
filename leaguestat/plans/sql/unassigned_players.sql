SELECT p.id, p.player_id, p.fio, p.team_id,
       CASE WHEN p.team_id IS NULL THEN 'no_team' ELSE 'unknown_team' END AS reason
FROM players p WHERE p.team_id IS NULL OR p.team_id NOT IN (SELECT id FROM teams)
