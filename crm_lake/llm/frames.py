"""Shared DataFrame helpers for corpus operators: reading, staging, and joins that avoid shuffling text."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, max_by, struct

from crm_lake.session import default_settings, configure_session
from crm_lake.sources.scratch import Stage, new_scratch_path, staging

BROADCAST_ROWS_SETTING = "spark.crm_lake.maxBroadcastRows"
# Assumes a few numeric columns per row: tens of megabytes as a hash table.
DEFAULT_BROADCAST_ROWS = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A text batch takes about 10x more memory once tokenized.
_BATCH_BYTES = "4m"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_python_workers(spark: SparkSession) -> SparkSession:
    """Ship helpers to Python workers, and default to small batches and a shared allocator unless already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    # The system allocator lets Arrow and NumPy reuse each other's freed memory.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    return configure_session(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `labels`, from a corpus directory."""
    return configure_python_workers(spark).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Open a `staging` context that cleans up each step's shuffle files as soon as its result is materialized."""
    with default_settings(
        configure_python_workers(spark), _SHUFFLE_CLEANUP_CONF
    ), staging(spark) as stage:
        yield stage


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new table in the shared scratch directory and read it back. The files are not cleaned up."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within the row limit.

    Above the limit, the join shuffles both sides and produces the same result.
    """
    return broadcast(df) if df.count() <= broadcast_limit(df.sparkSession) else df


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `df` against the materialized, single-column DataFrame `ids`."""
    (id_column,) = ids.columns
    excluded_ids = broadcast_if_small(ids).alias("unwanted")
    return df.alias("rows").join(
        excluded_ids,
        col(f"rows.{id_column}") == col(f"unwanted.{id_column}"),
        "left_anti",
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_column` value for each id.

    If there are no duplicate ids, only the id column is shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.select(id_column).groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    row_structs = df.select(struct("*").alias("row"))
    sort_key = struct(col("row")[content_column], col("row").cast("string"))
    return (
        row_structs.groupBy(col("row")[id_column])
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def most_frequent(counts: DataFrame) -> DataFrame:
    """Return the top rows of materialized `counts` by `n` that fit the broadcast limit without splitting ties."""
    # Counts summing to t have fewer than sqrt(2 t) distinct values, so this histogram is small.
    histogram = counts.groupBy("n").count()
    cumulative = histogram.withColumn(
        "rows", F.sum("count").over(Window.orderBy(desc("n")))
    )
    (min_count,) = (
        cumulative.filter(col("rows") <= broadcast_limit(counts.sparkSession))
        .agg(F.min("n"))
        .first()
    )
    return counts.filter(col("n") >= lit(min_count))
