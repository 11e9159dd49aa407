WITH c AS ({harvest_tournaments}),
t AS ({player_tournament_pairs}),
played AS (
  SELECT c.tournament_id, t.id FROM c JOIN t ON t.tournament = c.tournament_id::VARCHAR
  UNION
  SELECT c.tournament_id, p.id FROM (SELECT tournament_id, unnest(string_split(player_id, ';')) AS player_id FROM c) c
  JOIN players p ON p.player_id = c.player_id
),
n AS (
  SELECT played.tournament_id, count(DISTINCT teams.id) AS n_teams, count(DISTINCT played.id) AS n_players
  FROM played JOIN players p ON p.id = played.id LEFT JOIN teams ON teams.id = p.team_id GROUP BY played.tournament_id
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(n_teams, 0), coalesce(n_players, 0), c.tournament_id) AS INTEGER) AS place,
       c.tournament_id, c.date, c.name, coalesce(n_teams, 0) AS n_teams, coalesce(n_players, 0) AS n_players
FROM c LEFT JOIN n ON n.tournament_id = c.tournament_id
