SELECT count(*) AS row_count,
       row_count - count(director) AS null_director,
       row_count - count(cast_list) AS null_cast_list,
       row_count - count(country) AS null_country,
       row_count - count(date_added) AS null_date_added,
       row_count - count(rating) AS null_rating,
       row_count - count(duration) AS null_duration,
       row_count - count(release_year) AS null_release_year,
       null_director + null_cast_list + null_country + null_date_added + null_rating + null_duration
           + null_release_year AS total_nulls,
       count(*) FILTER (director = 'Unknown') AS filled_director,
       count(*) FILTER (cast_list = 'Unknown') AS filled_cast_list,
       count(*) FILTER (country = 'International') AS filled_country,
       count(*) FILTER (rating = 'Unknown') AS filled_rating,
       count(*) FILTER (duration = 'Unknown') AS filled_duration
FROM ({{stg_titles}})
