SELECT country,
       row_number() OVER (ORDER BY count(*) DESC, country) AS rank,
       count(*) AS titles,
       count(*) FILTER (show_type = 'Movie') AS movies,
       count(*) FILTER (show_type = 'TV Show') AS tv_shows
FROM ({{dim_showcountry}}) JOIN ({{selected_facts}}) USING (show_id)
GROUP BY country
QUALIFY rank <= 15
