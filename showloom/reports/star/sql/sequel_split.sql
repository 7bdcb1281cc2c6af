SELECT show_type, count(*) FILTER (NOT is_sequel) AS standalone, count(*) FILTER (is_sequel) AS sequel_series
FROM ({{flag_sequels}}) JOIN ({{selected_facts}}) USING (show_id)
GROUP BY show_type
