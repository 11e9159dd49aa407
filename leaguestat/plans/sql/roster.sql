SELECT p.id, p.fio, p.player_id, p.team_id, t.name AS team_name FROM players p JOIN teams t ON t.id = p.team_id
