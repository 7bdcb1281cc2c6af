SELECT show_id, rating, duration,
       coalesce(nullif(trim(duration, {{white_space}}), ''), trim(rating, {{white_space}})) AS repaired_duration
FROM raw_titles
WHERE regexp_full_match(trim(rating, {{white_space}}), '[0-9]+ (min|Season|Seasons)')
