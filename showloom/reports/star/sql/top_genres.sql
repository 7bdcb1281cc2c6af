SELECT genre, count(*) AS titles, row_number() OVER (ORDER BY count(*) DESC, genre) AS rank
FROM ({{dim_showgenre}}) SEMI JOIN ({{selected_facts}}) USING (show_id)
GROUP BY genre
QUALIFY rank <= 15
