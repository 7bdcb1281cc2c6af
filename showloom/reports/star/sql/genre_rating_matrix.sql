WITH pairs AS (
         FROM ({{dim_showgenre}})
         JOIN ({{dim_agerating}}) USING (show_id)
         SEMI JOIN ({{selected_facts}}) USING (show_id)
     ),
     top_genres AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 12),
     top_ratings AS (SELECT rating FROM pairs GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 8),
     kept AS (FROM pairs SEMI JOIN top_genres USING (genre) SEMI JOIN top_ratings USING (rating))
SELECT genre, rating, count(show_id) AS titles
FROM (SELECT genre, unnest((SELECT list(DISTINCT rating) FROM kept)) AS rating FROM top_genres)
LEFT JOIN kept USING (genre, rating)
GROUP BY ALL
