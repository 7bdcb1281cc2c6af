SELECT *,
       [
           name FOR name IN [
               'show_id', 'type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year',
               'rating', 'duration', 'listed_in', 'description'
           ] IF NOT list_contains(records[1], name)
       ] AS absent,
       CASE WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'broken'
            WHEN len(records) = 0 THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status,
       len([1 FOR fields IN records[2:] IF len(fields) <> 12]) AS bad_widths,
       len([
           1 FOR fields IN records[2:]
           IF fields[8] IS NOT NULL
              AND (NOT regexp_full_match(fields[8], '[+-]?[0-9]+') OR try_cast(fields[8] AS BIGINT) IS NULL)
       ]) AS bad_years,
       CASE WHEN status <> 'ok' THEN status
            WHEN bad_widths > 0 THEN 'field_count'
            WHEN bad_years > 0 THEN 'bad_year' END AS reason
FROM ({{landed_records}})
