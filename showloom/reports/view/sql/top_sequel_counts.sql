SELECT sequel_count, franchises FROM ({{franchise_distribution}}) WHERE in_top_five ORDER BY sequel_count
