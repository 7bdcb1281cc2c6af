WITH binned AS ({{binned_gaps}})
SELECT gap_bin, bin_order, show_type, count(gap) AS titles,
       (sum(count(gap)) OVER (PARTITION BY gap_bin))::BIGINT AS bin_total
FROM (
    SELECT DISTINCT gap_bin, bin_order, unnest((SELECT list(DISTINCT show_type) FROM binned)) AS show_type FROM binned
)
LEFT JOIN binned USING (gap_bin, bin_order, show_type)
GROUP BY gap_bin, bin_order, show_type
