SELECT *, dense_rank() OVER (ORDER BY total, country) AS country_order
FROM (
    SELECT country, show_type, titles, (sum(titles) OVER (PARTITION BY country))::BIGINT AS total
    FROM ({{country_credits}})
    WHERE country IN (SELECT country FROM ({{top_countries_per_type}}))
)
