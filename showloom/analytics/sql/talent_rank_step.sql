SELECT partnerships.person,
       count(*) AS partners,
       0.15 / (SELECT count(*) FROM previous) + 0.85 * sum(previous.score / previous.partners) AS score
FROM partnerships JOIN previous ON previous.person = partner
GROUP BY partnerships.person
