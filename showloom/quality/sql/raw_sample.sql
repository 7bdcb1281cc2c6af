SELECT row_number() OVER () AS row_no, *
FROM (
    SELECT show_id, show_type, title, release_year, rating, duration FROM raw_titles ORDER BY ALL NULLS FIRST LIMIT 10
)
