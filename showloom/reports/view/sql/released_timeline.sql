WITH dated AS ({{dated_view_rows}})
SELECT release_year, show_type, count(*) AS titles
FROM dated
WHERE show_type IS NOT NULL
  AND release_year BETWEEN (SELECT min(year_added) FROM dated) AND (SELECT max(year_added) FROM dated)
GROUP BY ALL
