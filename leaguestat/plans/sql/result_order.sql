WITH gs AS ({game_scores})
SELECT team_name, game_type, games_date, team_score, _score,
       CAST(row_number() OVER (PARTITION BY team_name, game_type ORDER BY _score DESC, games_date, team_score NULLS FIRST) AS INTEGER) AS _row,
       count(*) OVER (PARTITION BY team_name, game_type) AS count_games
FROM gs
