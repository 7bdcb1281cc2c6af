SELECT count(*) AS titles,
       count(*) FILTER (show_type = 'Movie') AS movies,
       count(*) FILTER (show_type = 'TV Show') AS tv_shows
FROM ({{catalog_listing}})
