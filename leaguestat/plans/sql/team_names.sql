SELECT id, name FROM teams
