SELECT file_id,
       first_value(file_id) OVER (PARTITION BY csv_text ORDER BY landed_at, file_id) AS first_file_id,
       count(*) OVER (PARTITION BY csv_text) AS copies
FROM landed_files
WHERE csv_text IN (SELECT csv_text FROM ({{file_verdicts}}) WHERE reason IS NULL AND len(records) > 1)
QUALIFY file_id <> first_file_id
