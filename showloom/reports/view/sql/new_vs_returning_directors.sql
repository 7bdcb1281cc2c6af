SELECT year_added, talent_status, count(*) AS credits,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year_added) AS pct
FROM (
    SELECT year_added,
           if(year_added = min(year_added) OVER (PARTITION BY name), 'New Director', 'Returning Director')
               AS talent_status
    FROM (SELECT year_added, unnest(string_split(director, ', ')) AS name FROM ({{dated_view_rows}}))
)
GROUP BY year_added, talent_status
