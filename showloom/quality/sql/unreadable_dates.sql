SELECT show_id,
       date_added AS date_text,
       CASE WHEN regexp_full_match(dates.date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dates.date_text >= '0001'
            THEN try_cast(dates.date_text AS DATE) END AS recovered_date
FROM ({{staging_dates}}) AS dates
WHERE quarantined
