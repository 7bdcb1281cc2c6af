SELECT *, year(date_added) AS year_added FROM ({{titles_wide}}) WHERE date_added IS NOT NULL
