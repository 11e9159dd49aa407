WITH positions AS ({game_positions})
SELECT p.games_date, p.game_type, p.team_score, p.pos,
       CASE WHEN p.team_score IS NULL THEN NULL ELSE coalesce(s.score, 0) END AS place_points
FROM positions p LEFT JOIN scores s ON s.position = p.pos
