WITH sightings AS (
    SELECT DISTINCT snapshot_date, export_no, next_date,
           struct_pack(
               show_id, show_type, title, director, cast_list, country, date_added, release_year,
               rating, duration, listed_in, description
           ) AS version
    FROM title_snapshots JOIN ({{export_calendar}}) USING (snapshot_date)
    WHERE show_id IS NOT NULL
)
SELECT version.*, valid_from, valid_to
FROM (
    SELECT version, min(snapshot_date) AS valid_from, last(next_date ORDER BY export_no) AS valid_to
    FROM (SELECT *, export_no - row_number() OVER (PARTITION BY version ORDER BY export_no) AS run FROM sightings)
    GROUP BY version, run
)
