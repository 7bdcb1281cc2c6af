SELECT 'star_filter_options' AS report, count(*) AS row_count FROM ({{star_filter_options}})
UNION ALL SELECT 'catalog_kpis', count(*) FROM ({{catalog_kpis}})
UNION ALL SELECT 'additions_by_year', count(*) FROM ({{additions_by_year}})
UNION ALL SELECT 'type_split', count(*) FROM ({{type_split}})
UNION ALL SELECT 'cumulative_growth', count(*) FROM ({{cumulative_growth}})
UNION ALL SELECT 'top_countries_by_type', count(*) FROM ({{top_countries_by_type}})
UNION ALL SELECT 'country_year_matrix', count(*) FROM ({{country_year_matrix}})
UNION ALL SELECT 'top_directors', count(*) FROM ({{top_directors}})
UNION ALL SELECT 'director_year_matrix', count(*) FROM ({{director_year_matrix}})
UNION ALL SELECT 'director_debuts', count(*) FROM ({{director_debuts}})
UNION ALL SELECT 'director_repeat_rate', count(*) FROM ({{director_repeat_rate}})
UNION ALL SELECT 'top_genres', count(*) FROM ({{top_genres}})
UNION ALL SELECT 'rating_distribution', count(*) FROM ({{rating_distribution}})
UNION ALL SELECT 'genre_rating_matrix', count(*) FROM ({{genre_rating_matrix}})
UNION ALL SELECT 'genre_trends', count(*) FROM ({{genre_trends}})
UNION ALL SELECT 'gap_distribution', count(*) FROM ({{gap_distribution}})
UNION ALL SELECT 'average_gap', count(*) FROM ({{average_gap}})
UNION ALL SELECT 'gap_year_matrix', count(*) FROM ({{gap_year_matrix}})
UNION ALL SELECT 'gap_summary', count(*) FROM ({{gap_summary}})
UNION ALL SELECT 'season_distribution', count(*) FROM ({{season_distribution}})
UNION ALL SELECT 'sequel_split', count(*) FROM ({{sequel_split}})
UNION ALL SELECT 'season_group_trends', count(*) FROM ({{season_group_trends}})
UNION ALL SELECT 'season_genre_matrix', count(*) FROM ({{season_genre_matrix}})
UNION ALL SELECT 'season_summary', count(*) FROM ({{season_summary}})
