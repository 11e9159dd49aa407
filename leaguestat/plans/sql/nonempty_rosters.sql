WITH l AS ({extract_roster_links})
SELECT url, tournament_id, count(*) AS n_links FROM l GROUP BY url, tournament_id
