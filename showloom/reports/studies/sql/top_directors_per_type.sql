SELECT show_type, director, count(*) AS titles,
       row_number() OVER (PARTITION BY show_type ORDER BY count(*) DESC, director) AS rank
FROM (SELECT show_type, unnest(directors) AS director FROM ({{title_facets}}))
WHERE show_type IN ('Movie', 'TV Show')
GROUP BY show_type, director
QUALIFY rank <= 10
