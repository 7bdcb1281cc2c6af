SELECT snapshot_date, row_number() OVER exports AS export_no, lead(snapshot_date) OVER exports AS next_date
FROM (SELECT DISTINCT snapshot_date FROM title_snapshots)
WINDOW exports AS (ORDER BY snapshot_date)
