WITH facts AS (
    SELECT selection_id AS chosen_by, show_id, show_type
    FROM (SELECT *, unnest(list_distinct(coalesce(show_types, ['Movie', 'TV Show']))) AS show_type FROM star_selections)
    JOIN raw_titles USING (show_type)
    WHERE release_year >= coalesce(year_lo, release_year) AND release_year <= coalesce(year_hi, release_year)
),
ids AS (SELECT DISTINCT chosen_by, show_id FROM facts)
SELECT selection_id,
       (SELECT count(*) FROM facts WHERE chosen_by = selection_id) AS titles,
       (SELECT count(*) FROM facts WHERE chosen_by = selection_id AND show_type = 'Movie') AS movies,
       (SELECT count(*) FROM facts WHERE chosen_by = selection_id AND show_type = 'TV Show') AS tv_shows,
       (SELECT count(DISTINCT country) FROM ({{dim_showcountry}}) JOIN ids USING (show_id)
        WHERE chosen_by = selection_id) AS countries,
       (SELECT count(DISTINCT genre) FROM ({{dim_showgenre}}) JOIN ids USING (show_id)
        WHERE chosen_by = selection_id) AS genres,
       (SELECT count(DISTINCT director) FROM ({{dim_showtitle}}) JOIN ids USING (show_id)
        WHERE chosen_by = selection_id) AS directors,
       (SELECT count(*) FROM ({{dim_agerating}}) JOIN ids USING (show_id)
        WHERE chosen_by = selection_id AND (ratings IS NULL OR list_contains(ratings, rating))) AS rated_titles
FROM star_selections
