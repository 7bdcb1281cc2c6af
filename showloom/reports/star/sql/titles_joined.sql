SELECT facts.*, rating, title, director
FROM ({{enrich_fact}}) AS facts
LEFT JOIN ({{dim_agerating}}) USING (show_id)
LEFT JOIN ({{dim_showtitle}}) USING (show_id)
WHERE show_id IN (SELECT show_id FROM ({{selected_facts}}))
