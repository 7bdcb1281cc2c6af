SELECT country, cast_name, count(DISTINCT show_id) AS titles,
       row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT show_id) DESC, cast_name) AS rank
FROM ({{dim_showcountry}}) JOIN ({{dim_showcast}}) USING (show_id)
GROUP BY country, cast_name
QUALIFY rank <= 10
