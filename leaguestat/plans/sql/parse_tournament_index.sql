WITH newest AS (
  SELECT url, arg_max(html, (fetched_at, html)) AS html
  FROM fetched_pages WHERE starts_with(url, '/b/tournaments/') GROUP BY url
),
trs AS (
  SELECT url, unnest(regexp_extract_all(string_agg(b, ''), '(?s)<tr>(.*?)</tr>', 1)) AS tr,
         unnest(generate_series(1, len(regexp_extract_all(string_agg(b, ''), '(?s)<tr>(.*?)</tr>', 1)))) AS k
  FROM (SELECT url, unnest(regexp_extract_all(html, '(?s)<tbody>(.*?)</tbody>', 1)) AS b FROM newest)
  GROUP BY url
),
cells AS (
  SELECT url, k, regexp_extract_all(tr, '(?s)<td>(.*?)</td>', 1) AS c FROM trs
),
linked AS (
  SELECT url, k, c[1] AS cell1, c[2] AS cell2 FROM cells
  WHERE len(c) >= 2 AND regexp_matches(c[2], '<a[ >]')
),
parsed AS (
  SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY k) AS INTEGER) AS row_pos,
         regexp_replace(cell1, '^\s+|\s+$', '', 'g') AS date_text,
         regexp_extract(cell2, 'href="([^"]*)"', 1) AS href,
         regexp_replace(replace(regexp_extract(cell2, '(?s)<a[^>]*>(.*?)</a>', 1), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS name
  FROM linked
)
SELECT url, row_pos, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            THEN CAST(try_strptime(date_text, '%d.%m.%Y') AS DATE) END AS date,
       name, href,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(href, '/')[-2], '[0-9]+') THEN string_split(href, '/')[-2] END AS BIGINT) AS tournament_id
FROM parsed
