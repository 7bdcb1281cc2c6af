SELECT country, titles, rank FROM ({{top_countries_by_type}})
