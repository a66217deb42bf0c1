"""Exact and approximate counts of stored rows and distinct records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from crm_lake.functions.times import utc_month
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.records import current_rows
from crm_lake.schemas import FEED_KEY, RECORD_KEY
from crm_lake.sources.catalog import RECORD_SKETCHES
from crm_lake.sources.lake import Lake, read_history

# A sketch of 2^14 registers takes 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def count_rows_by_feed(history: DataFrame) -> DataFrame:
    """Return exact counts of rows, batches, records and duplicates per tenant and resource."""
    batch_counts = history.groupBy(*FEED_KEY, "batch_id").agg(
        *alias_columns(n_rows=count("*"), n_ids=count_distinct("id"))
    )
    stored_counts = batch_counts.groupBy(*FEED_KEY).agg(
        *alias_columns(
            stored_rows=F.sum("n_rows"),
            n_batches=count("*"),
            repeated_rows=F.sum(col("n_rows") - col("n_ids")),
        )
    )
    current_counts = current_rows(history).groupBy(*FEED_KEY)
    current_counts = current_counts.agg(
        *alias_columns(current_rows=count("*"), live_rows=count_if(~col("archived")))
    )
    return stored_counts.join(current_counts, FEED_KEY).select(
        *FEED_KEY,
        "stored_rows",
        "n_batches",
        "current_rows",
        "live_rows",
        "repeated_rows"
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and current row counts to detect rows added by replays.

    Returns one row per tenant and resource. `repeated_rows` counts duplicate ids within a batch,
    excluding the first occurrence. These come from a record listed twice or a page stored twice.
    """
    return count_rows_by_feed(read_history(spark, data_dir))


def build_record_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the loaded records per resource and UTC month of extraction."""
    monthly_groups = history.groupBy(
        "resource", utc_month("extracted_at").alias("month")
    )
    sketch = hll_sketch_agg(xxhash64(*RECORD_KEY), HLL_LG_CONFIG_K)
    return monthly_groups.agg(*alias_columns(n_rows=count("*"), records=sketch))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct-count estimates per resource and month, with subtotals labeled 'all'."""
    estimate = hll_sketch_estimate(hll_union_agg("records"))
    totals = sketches.cube("resource", "month")
    totals = totals.agg(*alias_columns(n_rows=F.sum("n_rows"), approx_records=estimate))
    return transform_columns(
        totals, lambda name: coalesce(name, lit("all")), "resource", "month"
    )


def approx_record_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store mergeable HyperLogLog sketches of the history and use them to estimate distinct record counts.

    Returns one row per resource and extraction month, plus 'all' subtotals for each dimension. Estimates
    are within a few percent, and a record loaded in several months counts once in 'all'.
    """
    sketch_table = Lake(spark, lake_dir)[RECORD_SKETCHES]
    return combine_sketches(
        sketch_table.rewrite(build_record_sketches(read_history(spark, data_dir)))
    )
