SELECT show_id, change_id, show_type,
       nullif(trim(title, {{white_space}}), '') AS title,
       coalesce(nullif(trim(rating, {{white_space}}), ''), 'Unknown') AS rating,
       release_year,
       {{long_date}} AS date_added,
       (SELECT count(DISTINCT change_id) FROM title_changes WHERE show_id = winner.show_id) AS changes
FROM (SELECT *, trim(date_added, {{white_space}}) AS date_text FROM ({{winning_changes}})) AS winner
WHERE change_kind <> 'delete'
