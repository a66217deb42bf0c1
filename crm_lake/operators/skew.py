"""Utilities for skewed data, where one tenant, run or record may account for a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

GROUP_LIMIT_SETTING = "spark.crm_lake.maxGroupRows"
# Roughly the number of history rows that fit in Spark's advisory shuffle partition size of 64 MB.
DEFAULT_GROUP_LIMIT = 100_000

_NUM_HASH_BUCKETS = 1 << 16
_SKEW_FACTOR = 2


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> Column | None:
    """Return a predicate matching groups too large for one task, or None if there are none.

    Rows are counted in a fixed number of hash buckets and scaled by `weight`, so the data shuffled
    and collected is bounded regardless of key cardinality. Small groups that share a bucket with a
    skewed group also match; these false positives are harmless.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    limit = get_group_limit(df.sparkSession)
    bucket_sizes = df.groupBy(bucket.alias("bucket")).agg(
        (count("*") * weight).alias("size")
    )
    oversized = dict(bucket_sizes.filter(col("size") > limit).collect())
    # In a very large table every bucket exceeds the limit, so only outliers count as skewed.
    baseline = sum(oversized.values()) / _NUM_HASH_BUCKETS
    skewed = [
        idx for idx, size in oversized.items() if size > limit + _SKEW_FACTOR * baseline
    ]
    return bucket.isin(skewed) if skewed else None


def estimate_skew(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> tuple[Column | None, int]:
    """Return a skew predicate like `find_skewed_groups` and, in the same pass, a task count for the other groups.

    The count is at least the session's shuffle partition count, since a join reshuffles the side with fewer partitions.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    limit = get_group_limit(df.sparkSession)
    bucket_sizes = (
        df.select(bucket.alias("bucket"))
        .rollup("bucket")
        .agg((count("*") * weight).alias("size"))
    )
    oversized = dict(bucket_sizes.filter(col("size") > limit).collect())
    total = oversized.pop(None, 0)
    skewed = {
        idx: size
        for idx, size in oversized.items()
        if size > limit + _SKEW_FACTOR * total / _NUM_HASH_BUCKETS
    }
    shuffle_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    n_tasks = max(shuffle_partitions, math.ceil((total - sum(skewed.values())) / limit))
    return (bucket.isin(*skewed) if skewed else None), n_tasks


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to `agg_df`, which is already aggregated by the join key.

    Spark would otherwise reuse the aggregate's partitioning, which prevents adaptive query execution
    (AQE) from splitting skewed keys. The rebalance hint gives `agg_df` its own shuffle, so AQE can
    broadcast it if it is small at runtime, or else split skewed keys across tasks.
    """
    return df.join(agg_df.hint("rebalance"), list(on), how)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to `order_by`, with all its columns.

    Spark keeps only each task's top row per group before the shuffle, so skewed groups are cheap.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
