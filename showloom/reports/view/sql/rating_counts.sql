SELECT rating, count(*) AS titles FROM ({{catalog_listing}}) WHERE rating IS NOT NULL GROUP BY ALL
