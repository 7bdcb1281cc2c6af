"""Scope a study to the whole catalogue or to multiple `year_added` ranges at once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.numbers import total
from showloom.functions.titles import with_year_added
from showloom.operators.counting import count_by
from showloom.operators.ranges import join_year_ranges
from showloom.sources.scratch import materialize

_COUNTS_PER_TASK = 500_000


@dataclass(frozen=True)
class StudyScope:
    """Covers all titles, or those added in each of `ranges` (selection_id, year_lo, year_hi; null is unbounded).

    The catalogue is pre-aggregated by year once, and only those aggregates are replicated for each range.
    """

    ranges: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify each range in the results."""
        return [] if self.ranges is None else ["selection_id"]

    def rows(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows, adding `year_added` if `count` requires it."""
        return raw if self.ranges is None else with_year_added(raw)

    def count(self, rows: DataFrame, *keys: str, **counts: Column) -> DataFrame:
        """Compute the named aggregates, grouped by range and `keys`. The aggregates must be additive."""
        agg_exprs = [expr.alias(name) for name, expr in counts.items()]
        if self.ranges is None:
            return rows.groupBy(*keys).agg(*agg_exprs)
        yearly_counts = materialize(
            rows.groupBy(*dict.fromkeys(["year_added", *keys])).agg(*agg_exprs)
        )
        ranges = self.ranges.select(*self.keys, "year_lo", "year_hi")
        # Spark sizes tasks by their input, but the range join fans out, so size partitions by output row count instead.
        # Partitioning by `keys` co-locates all years of a key, which avoids shuffling the join output.
        row_counts = join_year_ranges(
            count_by(yearly_counts, "year_added", name="counts"), "year_added", ranges
        )
        num_partitions = (
            row_counts.agg(total("counts")).first()[0] // _COUNTS_PER_TASK + 1
        )
        joined = join_year_ranges(
            yearly_counts.repartition(num_partitions, *keys), "year_added", ranges
        )
        return joined.groupBy(*self.keys, *keys).agg(
            *(F.sum(name).alias(name) for name in counts)
        )
