"""The wide view: the denormalized star schema, with each title's countries, genres and cast as delimited strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from showloom.model.star import FACTS, STAR_TABLES
from showloom.operators.counting import find_duplicate_values
from showloom.operators.lanes import get_shuffle_partitions
from showloom.session import has_rows
from showloom.sources.warehouse import Warehouse

WIDE_VIEW = "titles_wide"
SEPARATOR = ", "

# An id that occurs n times fans out to n * n * n rows in the view. Up to this threshold, one task produces them all.
_MAX_COPIES_PER_TASK = 50

# Bridge tables are aggregated before the join to avoid fan-out. The cast is joined separately, so that queries
# that do not select it never scan it. Rows with a null id match nothing and bypass the joins, where they would
# all hash to one partition.
_WIDE_VIEW_SQL = """
WITH listed AS (
    SELECT *
    FROM {fact_showlist}
    LEFT JOIN (
        SELECT show_id,
               if(count(country) > 0, array_join(sort_array(collect_set(country)), '{separator}'), NULL) AS countries,
               if(count(genre) > 0, array_join(sort_array(collect_set(genre)), '{separator}'), NULL) AS genres
        FROM (
            SELECT show_id, country, NULL AS genre FROM {dim_showcountry}
            UNION ALL
            SELECT show_id, NULL, genre FROM {dim_showgenre}
        )
        GROUP BY show_id
    ) USING (show_id)
    LEFT JOIN (
        SELECT show_id, array_join(sort_array(collect_set(cast_name)), '{separator}') AS cast_members
        FROM {dim_showcast} GROUP BY show_id
    ) USING (show_id)
    WHERE show_id IS NOT NULL
),
{multiplied}
SELECT show_id, show_type, title, director, release_year, date_added, rating, duration, countries, genres, cast_members
FROM multiplied
UNION ALL
SELECT show_id, show_type, NULL, NULL, release_year, date_added, NULL, duration, NULL, NULL, NULL
FROM {fact_showlist}
WHERE show_id IS NULL
"""

_DIMENSION_JOIN_SQL = """
multiplied AS (
    SELECT * FROM listed LEFT JOIN {dim_showtitle} USING (show_id) LEFT JOIN {dim_agerating} USING (show_id)
)
"""

# Each id's facts get a round-robin salt (`lane`), and its titles and ratings are replicated for every salt value.
_SALTED_DIMENSION_JOIN_SQL = """
dealt AS (
    SELECT *, (row_number() OVER in_id - 1) % {tasks} AS lane
    FROM listed
    WINDOW in_id AS (PARTITION BY show_id ORDER BY show_type, duration, release_year, date_added)
),
lanes AS (
    SELECT show_id, explode(sequence(0, int(least(count(*), {tasks})) - 1)) AS lane
    FROM {fact_showlist} GROUP BY show_id
),
multiplied AS (
    SELECT *
    FROM (SELECT /*+ REPARTITION({tasks}, show_id, lane) */ * FROM dealt)
    LEFT JOIN (SELECT * FROM {dim_showtitle} JOIN lanes USING (show_id)) USING (show_id, lane)
    LEFT JOIN (SELECT * FROM {dim_agerating} JOIN lanes USING (show_id)) USING (show_id, lane)
)
"""


def publish_wide_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace the view over the stored star schema, and return it as a DataFrame.

    If any id is heavily duplicated at publish time, the view uses a salted join to spread each id across tasks,
    at the cost of three extra shuffles. The result is the same either way.
    """
    names = {name: warehouse.qualified(name) for name in STAR_TABLES}
    skewed_ids = find_duplicate_values(warehouse.read(FACTS), "show_id").where(
        col("copies") > _MAX_COPIES_PER_TASK
    )
    join_sql = (
        _SALTED_DIMENSION_JOIN_SQL if has_rows(skewed_ids) else _DIMENSION_JOIN_SQL
    )
    join_sql = join_sql.format(tasks=get_shuffle_partitions(warehouse.spark), **names)
    return warehouse.create_view(
        WIDE_VIEW,
        _WIDE_VIEW_SQL.format(separator=SEPARATOR, multiplied=join_sql, **names),
    )
