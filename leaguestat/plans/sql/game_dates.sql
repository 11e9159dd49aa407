WITH facts AS ({result_facts}),
d AS (SELECT DISTINCT games_date FROM facts)
SELECT games_date, strftime(games_date, '%Y-%m-%d') AS date_key,
       CAST(row_number() OVER (ORDER BY games_date) AS INTEGER) AS ordinal
FROM d
