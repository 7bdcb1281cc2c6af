SELECT show_id, show_type, release_year, year_added, gap AS gap_years, gap_bin FROM ({{binned_gaps}})
UNION ALL
SELECT show_id, show_type, release_year, year_added, gap, NULL FROM ({{selected_facts}}) WHERE gap >= 100
