SELECT row_number() OVER () AS row_no, *
FROM (
    SELECT show_id, show_type, left(title, 33) AS title, left(director, 23) AS director,
           left(country, 18) AS country, strftime(date_added, '%m-%d-%Y') AS date_added,
           release_year, rating, duration
    FROM ({{stg_titles}})
    ORDER BY ALL NULLS FIRST
    LIMIT 10
)
