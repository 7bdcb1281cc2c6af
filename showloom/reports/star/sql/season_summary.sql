SELECT 100 * avg((seasons = 1)::INT) AS single_pct,
       100 * avg((seasons >= 3)::INT) AS three_plus_pct,
       max(seasons) AS max_seasons
FROM ({{selected_facts}})
WHERE show_type = 'TV Show'
