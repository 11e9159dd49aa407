WITH now AS ({leaderboard}),
other AS (
  WITH scores AS (SELECT * FROM (VALUES (1, 10), (2, 7), (3, 5), (4, 3), (5, 2), (6, 1)) v(position, score))
  SELECT * FROM ({leaderboard}) b
)
SELECT n.team_name, n.place, n._sum_minus_2 AS total, o.place AS other_place, o._sum_minus_2 AS other_total,
       n.place - o.place AS place_change
FROM now n JOIN other o ON o.team_name = n.team_name
