SELECT DISTINCT show_id,
       min(show_id) OVER (PARTITION BY title, show_type, release_year, director) AS first_show_id,
       title, show_type, release_year, director
FROM (
    SELECT * REPLACE (trim(title, {{white_space}}) AS title, trim(director, {{white_space}}) AS director)
    FROM raw_titles
)
WHERE title <> '' AND director NOT IN ('', 'Unknown') AND show_type IS NOT NULL AND release_year IS NOT NULL
QUALIFY show_id <> first_show_id
