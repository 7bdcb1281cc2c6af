SELECT seasons, count(*) AS shows, row_number() OVER (ORDER BY seasons) <= 5 AS in_lowest_five
FROM (
    SELECT try_cast(regexp_extract(duration, '[0-9]+') AS BIGINT) AS seasons
    FROM ({{dated_view_rows}})
    WHERE lower(show_type) = 'tv show'
)
WHERE seasons IS NOT NULL
GROUP BY seasons
