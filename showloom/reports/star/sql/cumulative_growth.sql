SELECT DISTINCT year_added, count(*) OVER (ORDER BY year_added) AS cumulative
FROM ({{selected_facts}})
WHERE year_added IS NOT NULL
