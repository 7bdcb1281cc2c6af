SELECT show_id, show_type, duration, release_year, {{long_date}} AS date_added
FROM (SELECT *, trim(date_added, {{white_space}}) AS date_text FROM raw_titles)
