WITH calendar AS ({{export_calendar}}),
     contents AS (
         SELECT export_no, show_id,
                list_sort(list(DISTINCT [
                    show_type, title, director, cast_list, country, date_added, release_year::VARCHAR,
                    rating, duration, listed_in, description
                ])) AS versions
         FROM title_snapshots JOIN calendar USING (snapshot_date)
         WHERE show_id IS NOT NULL
         GROUP BY ALL
     )
SELECT snapshot_date, show_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN coalesce(array_to_string([
           name FOR name, place IN [
               'show_type', 'title', 'director', 'cast_list', 'country', 'date_added', 'release_year',
               'rating', 'duration', 'listed_in', 'description'
           ]
           IF list_sort(list_distinct([version[place:place] FOR version IN earlier]))
              IS DISTINCT FROM list_sort(list_distinct([version[place:place] FOR version IN later]))
       ], ','), '') END AS changed_columns
FROM (SELECT export_no + 1 AS export_no, show_id, versions AS earlier FROM contents)
FULL JOIN (SELECT export_no, show_id, versions AS later FROM contents) USING (export_no, show_id)
JOIN calendar USING (export_no)
WHERE export_no > 1 AND earlier IS DISTINCT FROM later
