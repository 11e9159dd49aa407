WITH f AS (SELECT DISTINCT url, fetched_at, html FROM fetched_pages),
o AS (SELECT url, fetched_at, html, lag(html) OVER (PARTITION BY url ORDER BY fetched_at, sha256(html)) AS prev FROM f)
SELECT url, fetched_at, CASE WHEN prev IS NULL THEN 'new' ELSE 'changed' END AS kind
FROM o WHERE prev IS NULL OR prev <> html
