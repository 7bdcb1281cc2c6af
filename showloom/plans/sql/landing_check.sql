SELECT file_id,
       strlen(csv_text) AS size_bytes,
       status,
       CASE WHEN readable THEN len(records) - 1 END AS row_count,
       CASE WHEN readable THEN len(records[1]) END AS column_count,
       CASE WHEN readable THEN coalesce(array_to_string(absent, ', '), '') END AS missing_columns
FROM (SELECT *, status NOT IN ('empty', 'broken') AS readable FROM ({{file_verdicts}}))
