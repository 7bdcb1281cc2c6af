WITH facts AS ({{selected_facts}})
SELECT count(*) AS titles,
       count(*) FILTER (show_type = 'Movie') AS movies,
       count(*) FILTER (show_type = 'TV Show') AS tv_shows,
       (SELECT count(DISTINCT country) FROM ({{dim_showcountry}}) SEMI JOIN facts USING (show_id)) AS countries,
       (SELECT count(DISTINCT genre) FROM ({{dim_showgenre}}) SEMI JOIN facts USING (show_id)) AS genres,
       (SELECT count(DISTINCT director) FROM ({{dim_showtitle}}) SEMI JOIN facts USING (show_id)) AS directors
FROM facts
