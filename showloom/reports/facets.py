"""Build dashboard filter options as rows of `facet` and `choice`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def build_value_facet(df: DataFrame, column: str) -> DataFrame:
    """Build a facet named after the column, with one choice per distinct non-null value."""
    return (
        df.select(lit(column).alias("facet"), col(column).alias("choice"))
        .dropna()
        .distinct()
    )


def build_aggregate_facets(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Build one facet per aggregate, with its value as the only choice. Null aggregates are omitted."""
    aggregated = df.agg(
        *(expr.cast("string").alias(facet) for facet, expr in aggregates.items())
    )
    return aggregated.unpivot([], list(aggregates), "facet", "choice").dropna()
