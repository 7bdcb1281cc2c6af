"""Data quality tests for the star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from showloom.model.star import (
    CAST,
    COUNTRIES,
    FACTS,
    GENRES,
    RATINGS,
    STAR_TABLES,
    TITLES,
    Star,
)
from showloom.operators.counting import find_duplicate_values, union_by_name

# Non-nullable columns for each table. Empty strings are allowed.
REQUIRED_COLUMNS = {
    FACTS: ("show_id",),
    TITLES: ("title", "director"),
    RATINGS: ("rating",),
    COUNTRIES: ("country",),
    GENRES: ("genre",),
    CAST: ("cast_name",),
}

UNIQUE_IDS_TEST = "unique:fact_showlist.show_id"
EQUAL_ROW_COUNT_TEST = "equal_rows:fact_showlist.dim_showtitle"


def run_tests(star: Star) -> DataFrame:
    """Run all tests and return test_name, failures and passed for each. A failing test does not stop the others.

    Fact table ids must be unique, REQUIRED_COLUMNS must be non-null, and the title dimension must have the
    same row count as the fact table. A single blank title fails the row count test.
    """
    test_exprs = {
        table: {
            f"not_null:{table}.{column}": count_if(isnull(column)) for column in columns
        }
        for table, columns in REQUIRED_COLUMNS.items()
    }
    # Count rows in the same scans as the null checks. One count is negated so that equal counts sum to zero.
    test_exprs[FACTS][EQUAL_ROW_COUNT_TEST] = F.count("*")
    test_exprs[TITLES][EQUAL_ROW_COUNT_TEST] = -F.count("*")

    count_dfs = [
        _aggregate_counts(star[table], counts) for table, counts in test_exprs.items()
    ]
    count_dfs.append(
        _aggregate_counts(
            find_duplicate_values(star[FACTS], "show_id"),
            {UNIQUE_IDS_TEST: F.count("*")},
        )
    )
    results = (
        union_by_name(count_dfs)
        .groupBy("test_name")
        .agg(F.abs(F.sum("failures")).alias("failures"))
    )
    return results.withColumn("passed", col("failures") == 0)


def compute_coverage(star: Star) -> DataFrame:
    """Count covered fact ids, missing fact ids and orphan ids (no fact row) for each dimension and bridge table.

    Missing ids are dropped from every report that joins the table. Orphans indicate an incomplete build or merge.
    """
    bits = {table: 1 << index for index, table in enumerate(STAR_TABLES)}
    tagged_ids = union_by_name(
        star[table].select("show_id", lit(bit).alias("tables"))
        for table, bit in bits.items()
    )
    id_masks = (
        tagged_ids.dropna().groupBy("show_id").agg(bit_or("tables").alias("tables"))
    )
    presence_flags = {
        table: col("tables").bitwiseAND(bit) != 0 for table, bit in bits.items()
    }
    has_fact = presence_flags.pop(FACTS)
    structs = [
        struct(
            lit(table).alias("table_name"),
            count_if(in_table & has_fact).alias("covered_ids"),
            count_if(~in_table & has_fact).alias("missing_ids"),
            count_if(in_table & ~has_fact).alias("orphan_ids"),
        )
        for table, in_table in presence_flags.items()
    ]
    return id_masks.agg(array(*structs).alias("entries")).select(inline("entries"))


def _aggregate_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    structs = [
        struct(lit(name).alias("test_name"), count.alias("failures"))
        for name, count in counts.items()
    ]
    return df.agg(array(*structs).alias("entries")).select(inline("entries"))
