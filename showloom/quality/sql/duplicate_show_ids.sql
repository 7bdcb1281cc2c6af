SELECT show_id, count(*) AS copies
FROM raw_titles
WHERE show_id IS NOT NULL
GROUP BY show_id
HAVING copies > 1
