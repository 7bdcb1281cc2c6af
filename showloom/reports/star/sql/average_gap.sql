WITH gaps AS (FROM ({{selected_facts}}) WHERE gap >= 0)
SELECT year_added, show_type, avg(gap) AS avg_gap
FROM (SELECT DISTINCT year_added, unnest((SELECT list(DISTINCT show_type) FROM gaps)) AS show_type FROM gaps)
LEFT JOIN gaps USING (year_added, show_type)
GROUP BY ALL
