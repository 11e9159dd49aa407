WITH new_teams AS ({register_teams}),
everyone AS (
  WITH teams AS (SELECT id, name FROM main.teams UNION ALL SELECT id, name FROM new_teams)
  SELECT id, fio, player_id, team_id, tournaments FROM main.players
  UNION ALL SELECT id, fio, player_id, team_id, tournaments FROM ({register_players}) r
),
refreshed AS (
  WITH players AS (SELECT * FROM everyone)
  SELECT id, fio, player_id, team_id, tournaments FROM ({refresh_histories}) f
),
rosters AS (
  SELECT rid, list(CAST(tournament_id AS VARCHAR) ORDER BY date, tournament_id) AS listed
  FROM (SELECT DISTINCT tournament_id, date, unnest(string_split(player_id, ';')) AS rid FROM ({harvest_tournaments}) h)
  GROUP BY rid
),
gaps AS (
  SELECT p.*, coalesce(list_filter(r.listed, lambda t: NOT coalesce(list_contains(string_split(p.tournaments, ','), t), false)), []) AS missing
  FROM refreshed p LEFT JOIN rosters r ON r.rid = p.player_id
)
SELECT id, fio, player_id, team_id,
       CASE WHEN len(missing) = 0 THEN tournaments
            ELSE concat_ws(',', nullif(tournaments, ''), array_to_string(missing, ',')) END AS tournaments,
       len(missing) AS n_added
FROM gaps
