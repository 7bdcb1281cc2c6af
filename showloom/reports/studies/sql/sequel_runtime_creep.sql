WITH movies AS (
    SELECT *, row_number() OVER (PARTITION BY franchise_base ORDER BY release_year, title, minutes) AS instalment
    FROM (
        SELECT trim(title, {{white_space}}) AS title, release_year, duration_number AS minutes
        FROM ({{title_facets}})
        WHERE show_type = 'Movie' AND release_year IS NOT NULL AND duration_number IS NOT NULL
    )
    JOIN (SELECT DISTINCT title, franchise_base FROM ({{flag_sequels}})) USING (title)
)
SELECT franchise_base, instalment, title, release_year, minutes,
       minutes - lag(minutes) OVER franchise AS minutes_change,
       minutes - first_value(minutes) OVER franchise AS change_from_first
FROM movies
WINDOW franchise AS (PARTITION BY franchise_base ORDER BY instalment)
QUALIFY count(*) OVER (PARTITION BY franchise_base) >= 2
