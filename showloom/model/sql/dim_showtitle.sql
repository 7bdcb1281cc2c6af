SELECT *
FROM (
    SELECT show_id,
           trim(title, {{white_space}}) AS title,
           coalesce(nullif(trim(director, {{white_space}}), ''), 'Unknown') AS director,
           trim(description, {{white_space}}) AS description
    FROM raw_titles
)
WHERE title <> ''
