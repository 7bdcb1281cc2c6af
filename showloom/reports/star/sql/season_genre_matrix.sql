WITH pairs AS (FROM ({{dim_showgenre}}) JOIN ({{selected_facts}}) USING (show_id) WHERE show_type = 'TV Show'),
     leaders AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10),
     kept AS (FROM pairs SEMI JOIN leaders USING (genre) WHERE seasons <= 8)
SELECT genre, seasons, count(show_id) AS shows
FROM (SELECT genre, unnest((SELECT list(DISTINCT seasons) FROM kept)) AS seasons FROM leaders)
LEFT JOIN kept USING (genre, seasons)
GROUP BY ALL
