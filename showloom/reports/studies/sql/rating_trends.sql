SELECT year_added, show_type, rating, count(*) AS titles,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year_added, show_type) AS pct
FROM (
    SELECT * REPLACE (coalesce(nullif(trim(rating, {{white_space}}), ''), 'Unknown') AS rating)
    FROM ({{title_facets}})
)
WHERE show_type IN ('Movie', 'TV Show') AND year_added IS NOT NULL
GROUP BY year_added, show_type, rating
