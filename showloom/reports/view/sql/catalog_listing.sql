WITH wide AS ({{titles_wide}})
SELECT show_id, title, show_type, release_year, rating, duration, countries, genres
FROM wide
WHERE show_type IS NOT NULL AND (genres IS NOT NULL OR (SELECT count(genres) FROM wide) = 0)
