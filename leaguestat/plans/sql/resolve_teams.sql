SELECT name, max(id) AS result_team_id, min(id) AS player_team_id, count(*) AS n_ids FROM teams GROUP BY name
