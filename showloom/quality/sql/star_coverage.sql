WITH ids AS (SELECT DISTINCT * FROM ({{star_ids}}) WHERE show_id IS NOT NULL),
     fact_ids AS (SELECT show_id AS fact_id FROM ids WHERE table_name = 'fact_showlist')
SELECT table_name,
       count(fact_id) AS covered_ids,
       (SELECT count(*) FROM fact_ids) - count(fact_id) AS missing_ids,
       count(show_id) - count(fact_id) AS orphan_ids
FROM unnest(['dim_showtitle', 'dim_agerating', 'dim_showcountry', 'dim_showgenre', 'dim_showcast']) AS star (table_name)
LEFT JOIN ids USING (table_name)
LEFT JOIN fact_ids ON fact_id = show_id
GROUP BY table_name
