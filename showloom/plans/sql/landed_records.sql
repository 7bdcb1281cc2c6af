-- Each file with its records, and each record as a list of field values.
SELECT file_id,
       csv_text,
       [
           [
               nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
           ]
           FOR record IN regexp_extract_all(
               regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
           )
           IF record <> ''
       ] AS records
FROM landed_files
