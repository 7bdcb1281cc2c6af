WITH series AS (FROM ({{title_facets}}) WHERE show_type = 'TV Show' AND duration_number IS NOT NULL)
SELECT facet, member, count(*) AS shows,
       100 * avg((duration_number = 1)::INT) AS one_season_pct,
       100 * avg((duration_number = 2)::INT) AS two_season_pct,
       100 * avg((duration_number >= 2)::INT) AS renewed_pct
FROM (
    SELECT 'all' AS facet, 'all' AS member, duration_number FROM series
    UNION ALL SELECT 'genre', unnest(genres), duration_number FROM series
    UNION ALL SELECT 'director', unnest(directors), duration_number FROM series
)
GROUP BY facet, member
