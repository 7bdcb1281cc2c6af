WITH pairs AS (FROM ({{dim_showtitle}}) JOIN ({{selected_facts}}) USING (show_id)),
     leaders AS (SELECT director FROM pairs GROUP BY director ORDER BY count(*) DESC, director LIMIT 10),
     kept AS (FROM pairs SEMI JOIN leaders USING (director) WHERE year_added IS NOT NULL)
SELECT director, year_added, count(show_id) AS titles
FROM (SELECT DISTINCT director, unnest((SELECT list(DISTINCT year_added) FROM kept)) AS year_added FROM kept)
LEFT JOIN kept USING (director, year_added)
GROUP BY ALL
