SELECT show_id, trim(unnest(string_split(listed_in, ',')), {{white_space}}) AS genre
FROM raw_titles
