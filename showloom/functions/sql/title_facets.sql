-- Each raw row with its date read and its lists split into distinct, trimmed, non-empty items.
SELECT * EXCLUDE (spaces, date_text),
       year({{long_date}}) AS year_added,
       try_cast(regexp_extract(duration, '[0-9]+') AS BIGINT) AS duration_number,
       list_distinct([nullif(trim(item, spaces), '') FOR item IN string_split(listed_in, ',')]) AS genres,
       list_distinct([
           nullif(trim(item, spaces), '')
           FOR item IN string_split(coalesce(nullif(trim(country, spaces), ''), 'International'), ',')
       ]) AS countries,
       list_distinct([
           nullif(nullif(trim(item, spaces), ''), 'Unknown') FOR item IN string_split(director, ',')
       ]) AS directors,
       list_distinct([
           nullif(nullif(trim(item, spaces), ''), 'Unknown') FOR item IN string_split(cast_list, ',')
       ]) AS cast_members
FROM (SELECT *, {{white_space}} AS spaces, trim(date_added, spaces) AS date_text FROM raw_titles)
