WITH pairs AS (
         SELECT country, unnest(string_split(genres, ', ')) AS genre
         FROM (SELECT unnest(string_split(countries, ', ')) AS country, genres FROM ({{dated_view_rows}}))
     ),
     top_countries AS (SELECT country FROM pairs GROUP BY country ORDER BY count(*) DESC, country LIMIT 10),
     top_genres AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10),
     kept AS (FROM pairs SEMI JOIN top_countries USING (country) SEMI JOIN top_genres USING (genre))
SELECT country, genre, 100 * count(kept.genre) / sum(count(kept.genre)) OVER (PARTITION BY country) AS pct
FROM (SELECT DISTINCT country, unnest((SELECT list(DISTINCT genre) FROM kept)) AS genre FROM kept)
LEFT JOIN kept USING (country, genre)
GROUP BY country, genre
