SELECT show_id, show_type, title,
       coalesce(nullif(trim(director, {{white_space}}), ''), 'Unknown') AS director,
       coalesce(nullif(trim(cast_list, {{white_space}}), ''), 'Unknown') AS cast_list,
       coalesce(nullif(trim(country, {{white_space}}), ''), 'International') AS country,
       staged_date AS date_added,
       release_year,
       coalesce(nullif(trim(rating, {{white_space}}), ''), 'Unknown') AS rating,
       coalesce(nullif(trim(duration, {{white_space}}), ''), 'Unknown') AS duration,
       listed_in, description
FROM ({{staging_dates}})
WHERE NOT quarantined
