WITH grouped AS (
    SELECT year_added, seasons, ['1 Season', '2 Seasons', '3 Seasons', '4+ Seasons'][least(seasons, 4)] AS season_group
    FROM ({{selected_facts}}) LEFT JOIN ({{dim_showtitle}}) USING (show_id)
    WHERE show_type = 'TV Show' AND seasons BETWEEN 1 AND 100 AND year_added IS NOT NULL
)
SELECT year_added, season_group, count(seasons) AS shows
FROM (
    SELECT DISTINCT year_added, unnest((SELECT list(DISTINCT season_group) FROM grouped)) AS season_group FROM grouped
)
LEFT JOIN grouped USING (year_added, season_group)
GROUP BY ALL
