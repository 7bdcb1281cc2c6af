WITH pairs AS (FROM ({{dim_showcountry}}) JOIN ({{selected_facts}}) USING (show_id) WHERE year_added IS NOT NULL),
     leaders AS (SELECT country FROM pairs GROUP BY country ORDER BY count(*) DESC, country LIMIT 12),
     kept AS (FROM pairs SEMI JOIN leaders USING (country))
SELECT country, year_added, count(show_id) AS titles
FROM (SELECT country, unnest((SELECT list(DISTINCT year_added) FROM kept)) AS year_added FROM leaders)
LEFT JOIN kept USING (country, year_added)
GROUP BY ALL
