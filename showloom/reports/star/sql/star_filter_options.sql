SELECT *
FROM (
    SELECT 'titles' AS facet, count(*)::VARCHAR AS choice FROM raw_titles
    UNION SELECT 'min_release_year', min(release_year)::VARCHAR FROM raw_titles
    UNION SELECT 'max_release_year', max(release_year)::VARCHAR FROM raw_titles
    UNION SELECT 'rating', rating FROM ({{dim_agerating}})
)
WHERE choice IS NOT NULL
