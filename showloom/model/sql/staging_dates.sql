-- Each raw row with the date text that staging reads, and the date in it.
SELECT *, {{long_date}} AS staged_date, date_text IS NOT NULL AND staged_date IS NULL AS quarantined
FROM (
    SELECT *, coalesce(nullif(trim(date_added, {{white_space}}), ''), 'January 01, ' || release_year) AS date_text
    FROM raw_titles
)
