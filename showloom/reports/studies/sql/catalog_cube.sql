SELECT grouping_id(show_type, year_added, country, genre) AS rolled_up,
       show_type, year_added, country, genre, count(DISTINCT row_no) AS titles
FROM (
    SELECT *, unnest(if(len(genres) > 0, genres, [NULL])) AS genre
    FROM (
        SELECT *, unnest(if(len(countries) > 0, countries, [NULL])) AS country
        FROM (SELECT row_number() OVER () AS row_no, show_type, year_added, countries, genres FROM ({{title_facets}}))
    )
)
GROUP BY CUBE (show_type, year_added, country, genre)
HAVING titles > 0
