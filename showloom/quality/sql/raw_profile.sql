SELECT column_name,
       CASE column_name WHEN 'release_year' THEN 'bigint' ELSE 'string' END AS data_type,
       count(*) AS row_count,
       count(*) - count(content) AS null_count,
       count(*) FILTER (trim(content, {{white_space}}) = '') AS blank_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_titles) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
