WITH gs AS ({game_scores})
SELECT team_name, game_type, count(*) AS count_games FROM gs GROUP BY team_name, game_type
