WITH wide AS ({{titles_wide}})
SELECT *
FROM (
    SELECT 'show_type' AS facet, show_type AS choice FROM wide
    UNION SELECT 'genre', trim(unnest(string_split(genres, ',')), {{white_space}}) FROM wide
    UNION SELECT 'min_year_added', min(year(date_added))::VARCHAR FROM wide
    UNION SELECT 'max_year_added', max(year(date_added))::VARCHAR FROM wide
)
WHERE choice IS NOT NULL
