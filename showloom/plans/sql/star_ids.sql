-- The show_id of every row of every star table.
SELECT 'fact_showlist' AS table_name, show_id FROM ({{fact_showlist}})
UNION ALL SELECT 'dim_showtitle', show_id FROM ({{dim_showtitle}})
UNION ALL SELECT 'dim_agerating', show_id FROM ({{dim_agerating}})
UNION ALL SELECT 'dim_showcountry', show_id FROM ({{dim_showcountry}})
UNION ALL SELECT 'dim_showgenre', show_id FROM ({{dim_showgenre}})
UNION ALL SELECT 'dim_showcast', show_id FROM ({{dim_showcast}})
