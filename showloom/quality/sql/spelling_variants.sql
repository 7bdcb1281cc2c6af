WITH catalog AS ({{title_facets}})
SELECT facet, spelling, count(*) AS titles,
       first_value(spelling) OVER alike AS preferred,
       first_value(count(*)) OVER alike AS preferred_titles
FROM (
    SELECT 'genre' AS facet, unnest(genres) AS spelling FROM catalog
    UNION ALL SELECT 'country', unnest(countries) FROM catalog WHERE trim(country, {{white_space}}) <> ''
    UNION ALL SELECT 'person', unnest(list_distinct(list_concat(directors, cast_members))) FROM catalog
)
GROUP BY facet, spelling
WINDOW alike AS (
    PARTITION BY facet, nfc_normalize(replace(replace(lower(spelling), 'ß', 'ss'), 'ς', 'σ'))
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> preferred
