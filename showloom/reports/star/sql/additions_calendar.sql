SELECT year_added,
       count(*) FILTER (month_added = 1) AS m01, count(*) FILTER (month_added = 2) AS m02,
       count(*) FILTER (month_added = 3) AS m03, count(*) FILTER (month_added = 4) AS m04,
       count(*) FILTER (month_added = 5) AS m05, count(*) FILTER (month_added = 6) AS m06,
       count(*) FILTER (month_added = 7) AS m07, count(*) FILTER (month_added = 8) AS m08,
       count(*) FILTER (month_added = 9) AS m09, count(*) FILTER (month_added = 10) AS m10,
       count(*) FILTER (month_added = 11) AS m11, count(*) FILTER (month_added = 12) AS m12,
       count(*) AS total
FROM ({{selected_facts}})
WHERE year_added IS NOT NULL
GROUP BY year_added
