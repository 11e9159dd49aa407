WITH gs AS ({game_scores}),
st AS ({season_totals}),
dw AS ({drop_worst_totals})
SELECT team_name, strftime(games_date, '%Y-%m-%d') AS label, team_score, game_type, _score FROM gs
UNION
SELECT team_name, '_sum_', NULL, game_type, _sum_ FROM st
UNION
SELECT team_name, '_sum_minus_2', NULL, game_type, _sum_minus_2 FROM dw
