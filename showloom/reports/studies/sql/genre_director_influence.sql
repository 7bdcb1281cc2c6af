SELECT *, row_number() OVER (ORDER BY directors DESC, genre) AS rank
FROM (
    SELECT genre, len(list_distinct(flatten(list(names)))) AS directors, count(*) AS titles
    FROM (SELECT unnest(genres) AS genre, directors AS names FROM ({{title_facets}}) WHERE len(directors) > 0)
    GROUP BY genre
)
QUALIFY rank <= 10
