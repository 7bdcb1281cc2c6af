WITH pairs AS (
         SELECT directing, unnest(cast_members) AS acting
         FROM (SELECT unnest(directors) AS directing, cast_members FROM ({{title_facets}}))
     ),
     partnerships AS MATERIALIZED (
         SELECT directing AS person, acting AS partner FROM pairs WHERE directing <> acting
         UNION SELECT acting, directing FROM pairs WHERE directing <> acting
     ),
     after_0 AS MATERIALIZED (
         SELECT person, count(*) AS partners, 1 / count(*) OVER () AS score FROM partnerships GROUP BY person
     ),
     after_1 AS MATERIALIZED (WITH previous AS (FROM after_0) {{talent_rank_step}}),
     after_2 AS MATERIALIZED (WITH previous AS (FROM after_1) {{talent_rank_step}}),
     after_3 AS MATERIALIZED (WITH previous AS (FROM after_2) {{talent_rank_step}}),
     after_4 AS MATERIALIZED (WITH previous AS (FROM after_3) {{talent_rank_step}}),
     after_5 AS MATERIALIZED (WITH previous AS (FROM after_4) {{talent_rank_step}}),
     after_6 AS MATERIALIZED (WITH previous AS (FROM after_5) {{talent_rank_step}}),
     after_7 AS MATERIALIZED (WITH previous AS (FROM after_6) {{talent_rank_step}}),
     after_8 AS MATERIALIZED (WITH previous AS (FROM after_7) {{talent_rank_step}}),
     after_9 AS MATERIALIZED (WITH previous AS (FROM after_8) {{talent_rank_step}}),
     after_10 AS MATERIALIZED (WITH previous AS (FROM after_9) {{talent_rank_step}})
SELECT * FROM after_10
