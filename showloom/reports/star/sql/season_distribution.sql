SELECT seasons,
       seasons || CASE WHEN seasons > 1 THEN ' Seasons' ELSE ' Season' END AS label,
       count(*) AS shows,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM ({{selected_facts}})
WHERE show_type = 'TV Show'
GROUP BY seasons
