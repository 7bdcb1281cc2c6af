"""Column expressions. All of them are native Spark functions, so they run inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so `expr` is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    Filters on generator output are not pushed down, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
