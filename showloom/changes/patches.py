"""Merge-on-read updates whose cost scales with the changed titles rather than the table size.

Changed ids are scattered, so even a modest batch touches nearly every file of a table. To avoid rewriting them
all, the table's view overlays a small patch on the unchanged base. Once the patch grows large, it is compacted
into the base.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from showloom.operators.counting import union_by_name
from showloom.sources.warehouse import ROWS, Warehouse

# Limit the ids in a patch so readers can broadcast them and avoid shuffling the base table.
MAX_PATCHED_IDS = 1_000_000

_PATCH = "patch"
_PATCHED_VIEW_SQL = """
SELECT /*+ BROADCAST(patched) */ *
FROM {base} AS base
LEFT ANTI JOIN (SELECT show_id FROM {patch} WHERE hides_base) AS patched ON patched.show_id = base.show_id
UNION ALL
SELECT {columns} FROM {patch} WHERE NOT hides_base
"""


def replace_titles(
    warehouse: Warehouse,
    name: str,
    ids: DataFrame,
    rows: DataFrame,
    most_patched_ids: int = MAX_PATCHED_IDS,
) -> tuple[DataFrame, DataFrame]:
    """Replace all rows whose show_id is in the distinct `ids` with `rows`, and return the table before and after.

    The update is atomic: even if it is interrupted, readers see either the complete old or the complete new table.
    """
    before_df = warehouse.read(name)
    parts = warehouse.parts(name)
    ids = ids.select("show_id")
    patch_df = union_by_name(
        [
            rows.withColumn("hides_base", lit(False)),
            ids.withColumn("hides_base", lit(True)),
        ]
    )
    if _PATCH in parts:
        patch_df = patch_df.unionByName(
            warehouse.spark.table(parts[_PATCH].table).join(ids, "show_id", "left_anti")
        )

    if patch_df.where("hides_base").count() > most_patched_ids:
        return before_df, warehouse.replace(
            name, before_df.join(ids, "show_id", "left_anti").unionByName(rows)
        )
    patch_part = warehouse.write_part(name, _PATCH, patch_df)
    query = _PATCHED_VIEW_SQL.format(
        base=parts[ROWS].table,
        patch=patch_part.table,
        columns=", ".join(before_df.columns),
    )
    return before_df, warehouse.create_view(name, query)
