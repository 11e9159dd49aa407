SELECT name, list(id ORDER BY id) AS ids, count(*) AS n_ids FROM teams GROUP BY name HAVING count(*) > 1
