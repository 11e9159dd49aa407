WITH held AS ({held_tournaments}),
links AS ({extract_roster_links}),
ids AS (
  SELECT url, string_agg(player_id, ';' ORDER BY link_pos) AS player_id FROM links WHERE player_id IS NOT NULL GROUP BY url
),
first_listing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tournament_id ORDER BY url, row_pos) AS n FROM held WHERE tournament_id IS NOT NULL) WHERE n = 1
)
SELECT f.tournament_id, f.date, f.name, i.player_id
FROM first_listing f JOIN ids i ON i.url = f.href WHERE i.player_id <> ''
