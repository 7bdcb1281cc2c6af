SELECT 'staging' AS stage, 'rows' AS item, count(*) AS amount FROM ({{stg_titles}})
UNION ALL SELECT 'staging', 'quarantined', count(*) FROM ({{unreadable_dates}})
UNION ALL SELECT 'staging', 'total_nulls', total_nulls FROM ({{staging_audit}})
UNION ALL {{star_run_items}}
