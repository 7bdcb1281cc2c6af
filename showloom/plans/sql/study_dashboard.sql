WITH ranged AS (
    SELECT selection_id, catalog.*
    FROM ({{title_facets}}) AS catalog
    JOIN view_selections ON year_added BETWEEN coalesce(year_lo, year_added) AND coalesce(year_hi, year_added)
),
typed AS (SELECT * FROM ranged WHERE show_type IN ('Movie', 'TV Show')),
credits AS (
    SELECT selection_id, show_type, release_year, releases, unnest(countries) AS member
    FROM (SELECT *, count(*) OVER (PARTITION BY selection_id, show_type, release_year) AS releases FROM typed)
    WHERE release_year IS NOT NULL
),
leaders AS (
    SELECT selection_id, show_type, member FROM credits GROUP BY selection_id, show_type, member
    QUALIFY row_number() OVER (PARTITION BY selection_id, show_type ORDER BY count(*) DESC, member) <= 10
)
SELECT selection_id, study, show_type, member, study_year, titles, directors, pct, rank
FROM (
    SELECT selection_id, 'genre_type_mix' AS study, member, year_added AS study_year, count(*) AS titles,
           100 * count(*) FILTER (show_type = 'Movie') / count(*) AS pct
    FROM (SELECT selection_id, show_type, year_added, unnest(genres) AS member FROM typed)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT selection_id, 'country_release_trends' AS study, show_type, member, release_year AS study_year,
           count(*) AS titles, 100 * count(*) / min(releases) AS pct
    FROM credits SEMI JOIN leaders USING (selection_id, show_type, member)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT selection_id, 'top_directors_per_type' AS study, show_type, member, count(*) AS titles,
           row_number() OVER (PARTITION BY selection_id, show_type ORDER BY count(*) DESC, member) AS rank
    FROM (SELECT selection_id, show_type, unnest(directors) AS member FROM typed)
    GROUP BY selection_id, show_type, member
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY directors DESC, member) AS rank
    FROM (
        SELECT selection_id, 'genre_director_influence' AS study, member, count(*) AS titles,
               len(list_distinct(flatten(list(names)))) AS directors
        FROM (SELECT selection_id, unnest(genres) AS member, directors AS names FROM ranged WHERE len(directors) > 0)
        GROUP BY ALL
    )
)
WHERE rank IS NULL OR rank <= 10
