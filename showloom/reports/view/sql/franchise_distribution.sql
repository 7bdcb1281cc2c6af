SELECT sequel_count, count(*) AS franchises,
       row_number() OVER (ORDER BY count(*) DESC, sequel_count) <= 5 AS in_top_five
FROM (
    SELECT count(*) - 1 AS sequel_count
    FROM ({{dated_view_rows}})
    LEFT JOIN (SELECT DISTINCT title, franchise_base FROM ({{flag_sequels}})) USING (title)
    WHERE lower(show_type) = 'movie'
    GROUP BY franchise_base
)
GROUP BY sequel_count
