SELECT show_id, show_type, title, director, release_year, date_added, rating, duration,
       (SELECT string_agg(DISTINCT country, ', ' ORDER BY country)
        FROM ({{dim_showcountry}}) WHERE show_id = fact.show_id) AS countries,
       (SELECT string_agg(DISTINCT genre, ', ' ORDER BY genre)
        FROM ({{dim_showgenre}}) WHERE show_id = fact.show_id) AS genres,
       (SELECT string_agg(DISTINCT cast_name, ', ' ORDER BY cast_name)
        FROM ({{dim_showcast}}) WHERE show_id = fact.show_id) AS cast_members
FROM ({{fact_showlist}}) AS fact
LEFT JOIN ({{dim_showtitle}}) USING (show_id)
LEFT JOIN ({{dim_agerating}}) USING (show_id)
