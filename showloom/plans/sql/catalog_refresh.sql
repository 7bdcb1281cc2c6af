WITH raw_titles AS MATERIALIZED ({{raw_load}}), verdicts AS MATERIALIZED ({{file_verdicts}})
SELECT 'landing' AS stage, 'files' AS item, count(*) AS amount FROM verdicts
UNION ALL SELECT 'landing', 'ok_files', count(*) FROM verdicts WHERE status = 'ok'
UNION ALL SELECT 'load', 'files', count(*) FROM verdicts WHERE reason IS NULL
UNION ALL SELECT 'load', 'rows', count(*) FROM raw_titles
UNION ALL {{star_run_items}}
