SELECT show_type, country, count(*) AS titles
FROM (SELECT show_type, unnest(string_split(countries, ', ')) AS country FROM ({{dated_view_rows}}))
WHERE show_type IS NOT NULL
GROUP BY ALL
