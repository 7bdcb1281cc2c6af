SELECT year_added, show_type, count(*) AS titles FROM ({{dated_view_rows}}) WHERE show_type IS NOT NULL GROUP BY ALL
