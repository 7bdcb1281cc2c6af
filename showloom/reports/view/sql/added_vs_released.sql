SELECT year_added AS calendar_year, show_type, show_type || 's Added (Platform Year)' AS metric, titles
FROM ({{added_timeline}})
UNION ALL
SELECT release_year, show_type, show_type || 's Released (Original Year)', titles
FROM ({{released_timeline}})
