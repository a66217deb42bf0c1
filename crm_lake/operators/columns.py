"""Helpers for adding and transforming columns and counting rows by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def transform_columns(
    df: DataFrame, func: Callable[[Column], Column], *names: str
) -> DataFrame:
    """Replace each named column with the result of applying `func` to it."""
    return df.withColumns({name: func(col(name)) for name in names})


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    JSON several times. Spark cannot push down a predicate on the output of a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_columns, inline(array(struct(*columns)))
    )


def count_by_key(keys: Sequence[str], **inputs: DataFrame) -> DataFrame:
    """Count the rows per key in each named input, using a single aggregation."""
    tagged_dfs = (
        df.select(*keys, lit(index).alias("_input"))
        for index, df in enumerate(inputs.values())
    )
    counts = {
        name: count_if(col("_input") == index) for index, name in enumerate(inputs)
    }
    return (
        reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*alias_columns(**counts))
    )
