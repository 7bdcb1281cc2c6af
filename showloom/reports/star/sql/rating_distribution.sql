SELECT rating, count(*) AS titles, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ({{dim_agerating}}) SEMI JOIN ({{selected_facts}}) USING (show_id)
GROUP BY rating
