SELECT 'model' AS stage, table_name AS item, row_count AS amount FROM ({{star_build}})
UNION ALL SELECT 'test', test_name, failures FROM ({{star_tests}})
