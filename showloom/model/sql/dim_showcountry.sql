SELECT show_id, trim(item, {{white_space}}) AS country
FROM (
    SELECT show_id,
           unnest(string_split(coalesce(nullif(trim(country, {{white_space}}), ''), 'International'), ',')) AS item
    FROM raw_titles
)
WHERE country <> ''
