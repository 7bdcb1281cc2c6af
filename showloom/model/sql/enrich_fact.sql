SELECT *,
       try_cast(regexp_extract(duration, '[0-9]+') AS DOUBLE) AS duration_value,
       trim(regexp_replace(duration, '[0-9]', '', 'g'), {{white_space}}) AS duration_unit,
       year(date_added) AS year_added,
       month(date_added) AS month_added
FROM ({{fact_showlist}})
