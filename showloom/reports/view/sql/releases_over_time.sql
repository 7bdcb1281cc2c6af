SELECT release_year, count(*) AS titles FROM ({{catalog_listing}}) WHERE release_year IS NOT NULL GROUP BY ALL
