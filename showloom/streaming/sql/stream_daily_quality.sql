SELECT changed_at::DATE AS change_day,
       count(*) AS changes,
       count(*) FILTER (change_kind = 'delete') AS deletes,
       count(*) FILTER (show_id IS NULL) AS null_ids,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
       count(*) FILTER (change_kind <> 'delete' AND coalesce(trim(title, {{white_space}}), '') = '') AS blank_titles,
       count(*) FILTER (change_kind <> 'delete' AND {{long_date}} IS NULL) AS undated
FROM (SELECT DISTINCT *, trim(date_added, {{white_space}}) AS date_text FROM title_changes)
GROUP BY ALL
