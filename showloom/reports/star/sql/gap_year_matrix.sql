WITH binned AS ({{binned_gaps}})
SELECT gap_bin, bin_order, year_added, count(gap) AS titles
FROM (
    SELECT DISTINCT gap_bin, bin_order, unnest((SELECT list(DISTINCT year_added) FROM binned)) AS year_added FROM binned
)
LEFT JOIN binned USING (gap_bin, bin_order, year_added)
GROUP BY ALL
