SELECT year_added, genre,
       count(*) FILTER (show_type = 'Movie') AS movies,
       count(*) FILTER (show_type = 'TV Show') AS tv_shows,
       100 * movies / count(*) AS movie_pct
FROM (SELECT show_type, year_added, unnest(genres) AS genre FROM ({{title_facets}}))
WHERE show_type IN ('Movie', 'TV Show') AND year_added IS NOT NULL
GROUP BY year_added, genre
