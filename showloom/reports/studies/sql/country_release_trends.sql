WITH released AS (
         SELECT show_type, release_year, countries, count(*) OVER (PARTITION BY show_type, release_year) AS releases
         FROM ({{title_facets}})
         WHERE show_type IN ('Movie', 'TV Show') AND release_year IS NOT NULL
     ),
     credits AS (SELECT *, unnest(countries) AS country FROM released),
     leaders AS (
         SELECT show_type, country FROM credits GROUP BY show_type, country
         QUALIFY row_number() OVER (PARTITION BY show_type ORDER BY count(*) DESC, country) <= 10
     )
SELECT show_type, country, release_year, count(*) AS titles, 100 * count(*) / min(releases) AS pct
FROM credits SEMI JOIN leaders USING (show_type, country)
GROUP BY ALL
