SELECT table_name,
       count(ids.table_name) AS row_count,
       count(DISTINCT show_id) AS show_ids,
       count(ids.table_name) - count(show_id) AS null_ids
FROM unnest([
    'fact_showlist', 'dim_showtitle', 'dim_agerating', 'dim_showcountry', 'dim_showgenre', 'dim_showcast'
]) AS star (table_name)
LEFT JOIN ({{star_ids}}) AS ids USING (table_name)
GROUP BY table_name
