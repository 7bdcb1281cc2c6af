SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null:fact_showlist.show_id' AS test_name, count(*) - count(show_id) AS failures
    FROM ({{fact_showlist}})
    UNION ALL SELECT 'not_null:dim_showtitle.title', count(*) - count(title) FROM ({{dim_showtitle}})
    UNION ALL SELECT 'not_null:dim_showtitle.director', count(*) - count(director) FROM ({{dim_showtitle}})
    UNION ALL SELECT 'not_null:dim_showgenre.genre', count(*) - count(genre) FROM ({{dim_showgenre}})
    UNION ALL SELECT 'not_null:dim_showcountry.country', count(*) - count(country) FROM ({{dim_showcountry}})
    UNION ALL SELECT 'not_null:dim_agerating.rating', count(*) - count(rating) FROM ({{dim_agerating}})
    UNION ALL SELECT 'not_null:dim_showcast.cast_name', count(*) - count(cast_name) FROM ({{dim_showcast}})
    UNION ALL SELECT 'unique:fact_showlist.show_id', count(*) FROM ({{duplicate_show_ids}})
    UNION ALL SELECT 'equal_rows:fact_showlist.dim_showtitle',
                     abs((SELECT count(*) FROM ({{fact_showlist}})) - (SELECT count(*) FROM ({{dim_showtitle}})))
)
