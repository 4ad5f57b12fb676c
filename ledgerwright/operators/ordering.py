"""Skew-tolerant running aggregates and lag/lead over ordered groups.

A window processes each group in a single task, and one owner or one catch-all stock number can account for a
third of a table. :class:`OrderedGroups` checks for skew first and uses plain windows if there is none.
Otherwise it range-partitions the rows into evenly sized slices, evaluates the windows within each slice,
and carries one aggregate per slice across partition boundaries. Both strategies return the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgerwright.operators.joins import join_summary
from ledgerwright.sources.task_sizes import PARTITIONS_SETTING
from ledgerwright.sources.workspace import materialize

# Groups up to this size are never worth splitting across partitions.
MIN_HOT_GROUP_ROWS = 50_000

_SLICE = "_slice"
_ORDINAL = "_ordinal"
_VALUE = "_value"
_CARRIED = "_carried"
_BUCKETS_PER_PARTITION = 16
_HOT_SHARE_OF_PARTITION = 0.25


def has_hot_group(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group has more rows than an evenly sized shuffle partition.

    Rows are counted per hash bucket, which gives an upper bound on group size and needs only a small shuffle.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = rows.groupBy(
        pmod(F.hash(*group_cols), lit(num_partitions * _BUCKETS_PER_PARTITION))
    ).count()
    max_count, total = bucket_counts.selectExpr("max(count)", "sum(count)").first()
    return total is not None and max_count > max(
        MIN_HOT_GROUP_ROWS, total / num_partitions
    )


def in_hot_group(rows: DataFrame, group_cols: Sequence[str]) -> Column | None:
    """A filter for the groups too large to be shuffled whole, and others of their hash buckets; None without any."""
    conf = rows.sparkSession.conf
    num_partitions = int(
        conf.get(PARTITIONS_SETTING, None) or conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*group_cols), lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(
        MIN_HOT_GROUP_ROWS,
        sum(bucket_counts.values()) / num_partitions * _HOT_SHARE_OF_PARTITION,
    )
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


@dataclass(frozen=True)
class OrderedGroups:
    """Rows with a total order within each group. Add columns with the ``with_`` methods, then read ``rows``."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[Column | str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[Column | str],
        gauge: DataFrame | None = None,
    ) -> Self:
        """Group and order ``rows``. If they are costly to recompute, pass ``gauge`` as a proxy for the skew check."""
        if not has_hot_group(rows if gauge is None else gauge, group_cols):
            return cls(rows, group_cols, order_by, is_sliced=False)
        partitioned = (
            rows.repartitionByRange(*group_cols, *order_by)
            .sortWithinPartitions(*group_cols, *order_by)
            .withColumns(
                {_SLICE: spark_partition_id(), _ORDINAL: monotonically_increasing_id()}
            )
        )
        # Range boundaries come from sampling, so materialize them before two query plans depend on them.
        return cls(
            materialize(partitioned, "slices"), group_cols, [_ORDINAL], is_sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _ORDINAL)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows seen by subsequent methods."""
        return replace(self, _rows=self._rows.where(condition))

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(name, "1")

    def with_running_sum(self, name: str, amount_sql: str) -> Self:
        """Add the running sum of a non-null SQL expression within each group, including the current row."""
        total = F.sum(_VALUE)
        running_sum = total.over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self._rows.withColumn(_VALUE, expr(amount_sql))
        if self.is_sliced:
            rows = self._carry(
                rows,
                total,
                total.over(self._across().rowsBetween(Window.unboundedPreceding, -1)),
            )
            running_sum = running_sum + coalesce(_CARRIED, lit(0))
        return self._adding(rows, name, running_sum)

    def with_running_min(self, name: str, value: str) -> Self:
        """Add the running minimum of a SQL expression within each group, including the current row."""
        minimum = F.min(_VALUE)
        running_min = minimum.over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self._rows.withColumn(_VALUE, expr(value))
        if self.is_sliced:
            rows = self._carry(
                rows,
                minimum,
                minimum.over(self._across().rowsBetween(Window.unboundedPreceding, -1)),
            )
            running_min = least(running_min, _CARRIED)
        return self._adding(rows, name, running_min)

    def with_previous(self, name: str, value: str) -> Self:
        """Add the previous non-null value of a SQL expression within each group, or null if there is none."""
        return self._with_nearest(name, value, "lag", "max_by")

    def with_next(self, name: str, value: str) -> Self:
        """Add the next non-null value of a SQL expression within each group, or null if there is none."""
        return self._with_nearest(name, value, "lead", "min_by")

    def _with_nearest(
        self, name: str, value: str, offset_func: str, boundary_func: str
    ) -> Self:
        offset_expr = expr(f"{offset_func}({_VALUE}) IGNORE NULLS")
        nearest = offset_expr.over(self._within())
        rows = self._rows.withColumn(_VALUE, expr(value))
        if self.is_sliced:
            boundary_value = expr(
                f"{boundary_func}({_VALUE}, {_ORDINAL}) FILTER (WHERE {_VALUE} IS NOT NULL)"
            )
            rows = self._carry(rows, boundary_value, offset_expr.over(self._across()))
            nearest = coalesce(nearest, _CARRIED)
        return self._adding(rows, name, nearest)

    def _carry(
        self, rows: DataFrame, slice_agg: Column, cross_slice_expr: Column
    ) -> DataFrame:
        """Join each row to the carry-over from its group's other slices. At most one group spans each boundary."""
        partition_cols = [*self._group, _SLICE]
        carry_over = (
            rows.groupBy(partition_cols)
            .agg(slice_agg.alias(_VALUE))
            .select(*partition_cols, cross_slice_expr.alias(_CARRIED))
            .where(isnotnull(_CARRIED))
        )
        return rows.join(materialize(carry_over, "carried"), partition_cols, "left")

    def _adding(self, rows: DataFrame, name: str, column: Column) -> Self:
        return replace(self, _rows=rows.withColumn(name, column).drop(_VALUE, _CARRIED))

    def _within(self) -> WindowSpec:
        partition_cols = [*self._group, _SLICE] if self.is_sliced else self._group
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(_SLICE)


def histogram_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    """Compute exact quantiles from a histogram of ``group_cols``, ``value`` and ``weight``, one row per distinct value.

    Returns each group's ``total`` weight and one column per name in ``percentiles``, holding the value at rank
    ``ceil(total * percentile / 100)``. The histogram is read more than once.
    """
    totals = histogram.groupBy(*group_cols).agg(expr("sum(weight) AS total"))
    cumulative = (
        OrderedGroups.of(histogram, group_cols, ["value"])
        .with_running_sum("reached", "weight")
        .rows
    )
    quantile_exprs = [
        expr(
            f"min(value) FILTER (WHERE reached * 100 >= total * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    return (
        join_summary(cumulative, totals, group_cols)
        .groupBy(*group_cols, "total")
        .agg(*quantile_exprs)
    )
