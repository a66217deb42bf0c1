"""Lag, lead and running aggregates that stay parallel under data skew.

A window sends each group to one task. Non-skewed groups still take that path, with a single
shuffle for any number of columns. Skewed groups are range-partitioned, sorted and split into slices.
The window is evaluated per slice, then merged with aggregates from the other slices.

    OrderedGroups.of(df, ["id"], ["time"]).with_columns(previous=lag("stage"), row_no=row_number()).rows()
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from crm_lake.operators.skew import find_skewed_groups, get_group_limit
from crm_lake.sources.scratch import materialize

Frame = tuple[int, int]
_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowColumn:
    """A window `function` over `value` that can be evaluated in slices.

    `summarize` aggregates one slice, and `merge` combines a slice's result with that of the others.
    Lag and lead have no `frame`.
    """

    value: Column
    function: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    frame: Frame | None = _THROUGH_CURRENT_ROW

    def over(self, window: WindowSpec) -> Column:
        return self.function(self.value).over(
            window.rowsBetween(*self.frame) if self.frame else window
        )

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.function(summary).over(
            window.rowsBetween(*_BEFORE_CURRENT_ROW) if self.frame else window
        )


def _first_in_slice(value: Column) -> Column:
    return min_by(value, "_position")


def _last_in_slice(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), col("_position")))


def lag(*fields: str) -> WindowColumn:
    """Return the previous row's fields as a struct, or null for a group's first row."""
    return WindowColumn(struct(*fields), F.lag, _last_in_slice, frame=None)


def lead(*fields: str) -> WindowColumn:
    """Return the next row's fields as a struct, or null for a group's last row."""
    return WindowColumn(struct(*fields), F.lead, _first_in_slice, frame=None)


def last_non_null(value: Column) -> WindowColumn:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowColumn(
        value, lambda column: last(column, ignorenulls=True), _last_in_slice
    )


def running_max(value: Column) -> WindowColumn:
    """Return the maximum value up to and including the current row."""
    return WindowColumn(value, F.max, F.max, greatest)


def max_before(value: Column) -> WindowColumn:
    """Return the maximum value before the current row."""
    return WindowColumn(value, F.max, F.max, greatest, _BEFORE_CURRENT_ROW)


def running_sum(value: Column) -> WindowColumn:
    """Return the cumulative sum up to and including the current row. Values must not be null."""
    return WindowColumn(
        value,
        F.sum,
        F.sum,
        lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def row_number() -> WindowColumn:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within each group. Keys must not be null."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    light: DataFrame
    heavy: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
        weight: int = 1,
    ) -> "OrderedGroups":
        """Measure group sizes and split off the skewed groups. Triggers one small Spark job.

        `sized_by` is a cheaper DataFrame to measure, in which each row represents `weight` rows of `df`.
        The measurement affects only performance, never the result.
        """
        is_skewed = find_skewed_groups(
            df if sized_by is None else sized_by, keys, weight
        )
        if is_skewed is None:
            return cls(keys, order, df, None)
        return cls(
            keys,
            order,
            df.filter(~is_skewed),
            _assign_slices(df.filter(is_skewed), keys, order),
        )

    def in_key_ranges(self) -> "OrderedGroups":
        """Range-partition non-skewed groups by key, so that the window shuffle also clusters the output."""
        return replace(self, light=self.light.repartitionByRange(*self.keys))

    def with_columns(self, **columns: WindowColumn) -> "OrderedGroups":
        """Add window columns. Independent columns are cheapest to add in a single call."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        light_df = self.light.withColumns(
            {name: column.over(window) for name, column in columns.items()}
        )
        heavy_df = (
            None
            if self.heavy is None
            else _apply_windows_by_slice(materialize(self.heavy), self.keys, columns)
        )
        return replace(self, light=light_df, heavy=heavy_df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a projection or filter, which must keep the key and sort columns. Filtering changes row adjacency."""
        heavy_df = None if self.heavy is None else func(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy_df)

    def first_of_stretches(self, column: str) -> "OrderedGroups":
        """Keep the first of consecutive rows with the same value in `column`, which must not be null."""
        return self._unlike_neighbour(column, lag(column))

    def last_of_stretches(self, column: str) -> "OrderedGroups":
        """Keep the last of consecutive rows with the same value in `column`, which must not be null."""
        return self._unlike_neighbour(column, lead(column))

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop("_position", "_slice"))

    def _unlike_neighbour(
        self, column: str, neighbour: WindowColumn
    ) -> "OrderedGroups":
        is_different = ~col(column).eqNullSafe(col(f"_neighbour.{column}"))
        with_neighbour = self.with_columns(_neighbour=neighbour)
        return with_neighbour.transform(
            lambda df: df.filter(is_different).drop("_neighbour")
        )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows globally, assign increasing positions and split them into slices of bounded size."""
    # Use the input partition id as a tiebreaker, so that rows with equal sort keys still spread across partitions.
    sort_keys = [*keys, *order, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop("_origin")
    sorted_df = sorted_df.withColumn("_position", monotonically_increasing_id())
    return sorted_df.withColumn(
        "_slice", expr(f"_position div {get_group_limit(df.sparkSession)}")
    )


def _apply_windows_by_slice(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, WindowColumn]
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy("_position")
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = df.groupBy(*slice_key).agg(
        *(
            column.summarize(column.value).alias(name)
            for name, column in columns.items()
        )
    )
    correction_columns = (
        column.from_other_slices(col(name), group_window).alias(name)
        for name, column in columns.items()
    )
    corrections = summaries.select(
        *slice_key, struct(*correction_columns).alias("_others")
    )
    merged_columns = {
        name: column.merge(column.over(slice_window), col(f"_others.{name}"))
        for name, column in columns.items()
    }
    return df.join(corrections, slice_key).withColumns(merged_columns).drop("_others")
