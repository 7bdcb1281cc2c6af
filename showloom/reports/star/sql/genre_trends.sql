WITH pairs AS (FROM ({{dim_showgenre}}) JOIN ({{selected_facts}}) USING (show_id) WHERE year_added IS NOT NULL),
     leaders AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 5),
     kept AS (FROM pairs SEMI JOIN leaders USING (genre))
SELECT year_added, genre, count(show_id) AS titles
FROM (SELECT genre, unnest((SELECT list(DISTINCT year_added) FROM kept)) AS year_added FROM leaders)
LEFT JOIN kept USING (genre, year_added)
GROUP BY ALL
