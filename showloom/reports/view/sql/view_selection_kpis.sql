WITH wide AS MATERIALIZED (
         SELECT show_type, genres AS genre_text, year(date_added) AS year_added,
                count(genres) OVER () = 0 AS no_genres_at_all
         FROM ({{titles_wide}})
     ),
     passing AS (
         SELECT selection_id AS chosen_by, show_type
         FROM wide JOIN view_selections ON list_contains(coalesce(show_types, [show_type]), show_type)
         WHERE CASE WHEN genres IS NULL THEN genre_text IS NOT NULL OR no_genres_at_all
                    ELSE len(genres) = 0 OR list_bool_or([contains(genre_text, genre) FOR genre IN genres]) END
     )
SELECT selection_id,
       (SELECT count(*) FROM passing WHERE chosen_by = selection_id) AS titles,
       (SELECT count(*) FROM passing WHERE chosen_by = selection_id AND show_type = 'Movie') AS movies,
       (SELECT count(*) FROM passing WHERE chosen_by = selection_id AND show_type = 'TV Show') AS tv_shows,
       (SELECT count(*) FROM wide
        WHERE year_added BETWEEN coalesce(year_lo, 0) AND coalesce(year_hi, 9999)) AS added_in_range
FROM view_selections
