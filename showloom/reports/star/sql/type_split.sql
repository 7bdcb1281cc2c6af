SELECT show_type, count(*) AS titles, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ({{selected_facts}})
GROUP BY show_type
