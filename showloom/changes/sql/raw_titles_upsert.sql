SELECT * FROM raw_titles ANTI JOIN title_changes USING (show_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, changed_at, received_at)
FROM ({{winning_changes}})
WHERE change_kind <> 'delete'
