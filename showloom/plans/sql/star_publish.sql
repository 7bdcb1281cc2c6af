WITH ruled AS (
    SELECT *,
           CASE WHEN show_id IS NULL THEN 'null_id'
                WHEN coalesce(trim(title, {{white_space}}), '') = '' THEN 'blank_title'
                WHEN row_number() OVER (PARTITION BY whole) > 1 THEN 'extra_copy' END AS fault
    FROM main.raw_titles AS whole
),
screened AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(count(*) OVER (PARTITION BY show_id, fault) > 1, 'conflicting_id', 'accepted')) AS item
    FROM ruled
),
-- The star's specifications read this in place of the table.
raw_titles AS (SELECT * EXCLUDE (item) FROM screened WHERE item = 'accepted')
SELECT 'screen' AS stage, item, count(screened.item) AS amount
FROM unnest(['accepted', 'null_id', 'blank_title', 'extra_copy', 'conflicting_id']) AS rules (item)
LEFT JOIN screened USING (item)
GROUP BY item
UNION ALL
SELECT * FROM ({{star_run_items}})
