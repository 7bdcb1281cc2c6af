SELECT facts.*, gap_bin, bin_order::BIGINT AS bin_order
FROM ({{selected_facts}}) AS facts
JOIN (VALUES
    (1, '<1yr', 0, 0), (2, '1yr', 1, 1), (3, '2yr', 2, 2), (4, '3-4yr', 3, 4), (5, '5-7yr', 5, 7),
    (6, '8-11yr', 8, 11), (7, '12-19yr', 12, 19), (8, '20yr+', 20, 99)
) AS bins (bin_order, gap_bin, low, high) ON gap BETWEEN low AND high
