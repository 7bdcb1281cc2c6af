-- The facts of the default selection.
SELECT *,
       coalesce(try_cast(regexp_extract(duration, '[0-9]+') AS BIGINT), 1) AS seasons,
       try_cast(year_added::HUGEINT - release_year AS BIGINT) AS gap
FROM ({{enrich_fact}})
WHERE show_type IN ('Movie', 'TV Show') AND release_year IS NOT NULL
