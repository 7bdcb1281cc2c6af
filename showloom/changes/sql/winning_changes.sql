SELECT *
FROM title_changes
WHERE show_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1
