SELECT median(gap) AS median_gap, 100 * avg((gap = 0)::INT) AS same_year_pct, 100 * avg((gap >= 5)::INT) AS library_pct
FROM ({{selected_facts}})
WHERE gap >= 0
