SELECT 'view_filter_options' AS report, count(*) AS row_count FROM ({{view_filter_options}})
UNION ALL SELECT 'view_kpis', count(*) FROM ({{view_kpis}})
UNION ALL SELECT 'added_timeline', count(*) FROM ({{added_timeline}})
UNION ALL SELECT 'released_timeline', count(*) FROM ({{released_timeline}})
UNION ALL SELECT 'top_countries_per_type', count(*) FROM ({{top_countries_per_type}})
UNION ALL SELECT 'country_comparison', count(*) FROM ({{country_comparison}})
UNION ALL SELECT 'new_vs_returning_directors', count(*) FROM ({{new_vs_returning_directors}})
UNION ALL SELECT 'added_vs_released', count(*) FROM ({{added_vs_released}})
UNION ALL SELECT 'franchise_distribution', count(*) FROM ({{franchise_distribution}})
UNION ALL SELECT 'view_season_distribution', count(*) FROM ({{view_season_distribution}})
UNION ALL SELECT 'country_genre_mix', count(*) FROM ({{country_genre_mix}})
UNION ALL SELECT 'releases_over_time', count(*) FROM ({{releases_over_time}})
UNION ALL SELECT 'rating_counts', count(*) FROM ({{rating_counts}})
UNION ALL SELECT 'catalog_listing', count(*) FROM ({{catalog_listing}})
