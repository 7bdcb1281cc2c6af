SELECT show_id, coalesce(nullif(trim(rating, {{white_space}}), ''), 'Unknown') AS rating
FROM raw_titles
