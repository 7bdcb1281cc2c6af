WITH catalog AS (
    SELECT *, coalesce(nullif(trim(rating, {{white_space}}), ''), 'Unknown') AS age_rating,
           coalesce(trim(title, {{white_space}}) IN (SELECT title FROM ({{flag_sequels}}) WHERE is_sequel), false)
               AS sequel
    FROM ({{title_facets}})
    WHERE show_type = 'Movie' OR (show_type = 'TV Show' AND duration_number IS NOT NULL)
)
SELECT facet, member,
       count(*) FILTER (show_type = 'Movie') AS movies,
       100 * avg(sequel::INT) FILTER (show_type = 'Movie') AS sequel_pct,
       count(*) FILTER (show_type = 'TV Show') AS shows,
       100 * avg((duration_number >= 2)::INT) FILTER (show_type = 'TV Show') AS renewed_pct
FROM (
    SELECT 'genre' AS facet, unnest(genres) AS member, * FROM catalog
    UNION ALL SELECT 'rating', age_rating, * FROM catalog
    UNION ALL SELECT 'country', unnest(countries), * FROM catalog
    UNION ALL SELECT 'year_added', year_added::VARCHAR, * FROM catalog WHERE year_added IS NOT NULL
)
GROUP BY facet, member
