SELECT seasons, shows FROM ({{view_season_distribution}}) WHERE in_lowest_five ORDER BY seasons
