SELECT show_type, count(*) AS titles
FROM raw_titles
WHERE show_type NOT IN ('Movie', 'TV Show')
GROUP BY show_type
