WITH ss AS ({season_standings}),
t AS (
  SELECT team_name,
         max(CASE WHEN label = '_sum_' THEN value END) AS _sum_,
         max(CASE WHEN label = '_sum_minus_2' THEN value END) AS _sum_minus_2
  FROM ss GROUP BY team_name
)
SELECT CAST(row_number() OVER (ORDER BY _sum_minus_2 DESC NULLS LAST, team_name) AS INTEGER) AS place,
       team_name, _sum_, _sum_minus_2
FROM t
