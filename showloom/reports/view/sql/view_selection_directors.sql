SELECT selection_id, year_added, talent_status, count(*) AS credits,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY selection_id, year_added) AS pct
FROM (
    SELECT selection_id, year_added,
           if(year_added = min(year_added) OVER (PARTITION BY selection_id, name), 'New Director', 'Returning Director')
               AS talent_status
    FROM (SELECT year_added, unnest(string_split(director, ', ')) AS name FROM ({{dated_view_rows}}))
    JOIN view_selections ON year_added BETWEEN coalesce(year_lo, 0) AND coalesce(year_hi, 9999)
)
GROUP BY selection_id, year_added, talent_status
