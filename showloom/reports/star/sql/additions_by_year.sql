WITH dated AS (FROM ({{selected_facts}}) WHERE year_added IS NOT NULL)
SELECT year_added, show_type, count(dated.year_added) AS titles
FROM (SELECT DISTINCT year_added, unnest((SELECT list(DISTINCT show_type) FROM dated)) AS show_type FROM dated)
LEFT JOIN dated USING (year_added, show_type)
GROUP BY ALL
