"""Rewind watermarks that have advanced past changes that were never loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crm_lake.operators.columns import alias_columns
from crm_lake.plans.pages.audits import find_changes_behind_watermarks
from crm_lake.schemas import FEED_KEY
from crm_lake.sources.catalog import RECORD_HISTORY, SYNC_WATERMARKS
from crm_lake.sources.lake import Lake, read_api_pages
from crm_lake.sources.scratch import materialize


def compute_safe_watermarks(
    pages: DataFrame, watermarks: DataFrame, history: DataFrame
) -> DataFrame:
    """For each feed with missed changes, return their count and the latest `watermark_at` that includes them all."""
    missed_changes = find_changes_behind_watermarks(pages, watermarks, history)
    by_feed = missed_changes.groupBy(
        *FEED_KEY, col("watermark_at").alias("previous_at")
    )
    return by_feed.agg(
        *alias_columns(watermark_at=F.min("source_time"), n_missed=count("*"))
    )


def rewind_watermarks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rewind each watermark just far enough for the next run to backfill the missed changes.

    This fixes the gaps found by `missed_updates` without a full reload, and returns the updated watermarks.
    Use it between runs: an in-progress run keeps its pinned watermark and advances the
    stored one again when it completes.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, RECORD_HISTORY, SYNC_WATERMARKS)
    rewound = compute_safe_watermarks(
        read_api_pages(spark, data_dir), lake.watermarks.read(), lake.history.read()
    )
    rewound = materialize(rewound)
    lake.watermarks.upsert(rewound)
    return rewound
