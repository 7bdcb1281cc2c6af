SELECT year_added, count(*) AS new_directors
FROM (
    SELECT min(year_added) AS year_added
    FROM ({{dim_showtitle}}) JOIN ({{selected_facts}}) USING (show_id)
    GROUP BY director
)
WHERE year_added IS NOT NULL
GROUP BY year_added
