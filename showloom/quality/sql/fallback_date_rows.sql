SELECT show_id, title, release_year, strftime(date_added, '%m-%d-%Y') AS date_added
FROM ({{stg_titles}}) AS staged
WHERE month(staged.date_added) = 1 AND day(staged.date_added) = 1
