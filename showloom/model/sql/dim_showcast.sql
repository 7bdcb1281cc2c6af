SELECT *
FROM (SELECT show_id, trim(unnest(string_split(cast_list, ',')), {{white_space}}) AS cast_name FROM raw_titles)
WHERE cast_name <> ''
