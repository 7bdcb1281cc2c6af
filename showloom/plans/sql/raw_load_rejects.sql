SELECT file_id, reason, CASE reason WHEN 'field_count' THEN bad_widths WHEN 'bad_year' THEN bad_years END AS bad_records
FROM ({{file_verdicts}})
WHERE reason IS NOT NULL
