SELECT file_id, reason IS NULL AS loaded, if(loaded, len(records) - 1, 0) AS row_count FROM ({{file_verdicts}})
