-- Each subquery measures the star of another catalogue by giving it the name raw_titles.
WITH touched AS (FROM raw_titles SEMI JOIN title_changes USING (show_id)),
     surviving AS (FROM ({{winning_changes}}) WHERE change_kind <> 'delete'),
     merged AS ({{raw_titles_upsert}})
SELECT table_name, starting.row_count AS rows_before, removed.row_count AS rows_removed,
       added.row_count AS rows_added, rebuilt.row_count
FROM ({{star_build}}) AS starting
JOIN (WITH raw_titles AS (FROM touched) {{star_build}}) AS removed USING (table_name)
JOIN (WITH raw_titles AS (FROM surviving) {{star_build}}) AS added USING (table_name)
JOIN (WITH raw_titles AS (FROM merged) {{star_build}}) AS rebuilt USING (table_name)
