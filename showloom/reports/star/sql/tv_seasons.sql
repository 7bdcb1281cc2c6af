SELECT show_id, year_added, duration, seasons,
       CASE WHEN seasons BETWEEN 1 AND 100
            THEN ['1 Season', '2 Seasons', '3 Seasons', '4+ Seasons'][least(seasons, 4)] END AS season_group
FROM ({{selected_facts}})
WHERE show_type = 'TV Show'
