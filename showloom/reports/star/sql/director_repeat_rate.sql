SELECT count(*) AS directors,
       count(*) FILTER (titles > 1) AS repeat_directors,
       100 * repeat_directors / nullif(directors, 0) AS repeat_pct
FROM (SELECT count(*) AS titles FROM ({{dim_showtitle}}) JOIN ({{selected_facts}}) USING (show_id) GROUP BY director)
