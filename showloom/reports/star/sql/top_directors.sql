SELECT director, count(*) AS titles, row_number() OVER (ORDER BY count(*) DESC, director) AS rank
FROM ({{dim_showtitle}}) JOIN ({{selected_facts}}) USING (show_id)
GROUP BY director
QUALIFY rank <= 20
