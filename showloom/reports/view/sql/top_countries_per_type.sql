SELECT *, row_number() OVER (PARTITION BY show_type ORDER BY titles DESC, country) AS rank
FROM ({{country_credits}})
WHERE show_type IN ('Movie', 'TV Show')
QUALIFY rank <= 10
