"""Full and incremental loads.

Each job reads captured pages from `data_dir`, which is treated as read-only, and writes to the lake at
`lake_dir`. A chain is loaded from page 0 through its first page with no next cursor, stopping before
any missing or invalid page. Rerunning a job resumes from the commit log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crm_lake.operators.columns import count_by_key
from crm_lake.operators.loading import normalize, with_null_watermark
from crm_lake.operators.runs import has_status, explode_run_resources
from crm_lake.plans.deals.report import REPORT_VIEW, register_views
from crm_lake.plans.ingest.loader import (
    finalize_from_checkpoints,
    pin_watermarks,
    load_chains,
)
from crm_lake.schemas import FEED_KEY, LOADING_STATUSES
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import RECORD_HISTORY, SCAN_RUNS, SYNC_WATERMARKS
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import staging


def load_all(lake: Lake, capture: Capture) -> DataFrame:
    """Load all captured records, ignoring watermarks, and return the checkpoints."""
    with staging(lake.spark) as stage:
        return load_chains(
            lake, capture, stage(with_null_watermark(capture.chains())), stage
        ).checkpoints


def load_changes(
    lake: Lake, capture: Capture, chains: DataFrame | None = None
) -> DataFrame:
    """Load the records that pass the watermark filter and return the checkpoints."""
    chains = pin_watermarks(lake, capture.chains() if chains is None else chains)
    with staging(lake.spark) as stage:
        return load_chains(lake, capture, chains, stage).checkpoints


def ingest_full_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tenant: str | None = None,
    run: str | None = None,
    resources: Sequence[str] | None = None,
) -> DataFrame:
    """Build and return the initial history table from captured pages.

    Each page is validated in full before any of its records are written. Chains that fail on an invalid
    page are listed in the lake's `checkpoints` table with their `fault`.
    """
    capture = Capture.read(spark, data_dir).only(tenant, run, resources)
    lake = Lake(spark, lake_dir)
    load_all(lake, capture)
    return lake.history.read()


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge records changed since each watermark into the history table and return the table.

    Each page overwrites its batch, so rows left by an earlier attempt are not duplicated. Only
    new rows are written, regardless of the table's size.
    """
    lake = Lake(spark, lake_dir, state_dir).adopt(
        data_dir, RECORD_HISTORY, SYNC_WATERMARKS
    )
    load_changes(lake, Capture.read(spark, data_dir))
    return lake.history.read()


def ingest_checkpoints(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run an incremental load and return each chain's saved cursor, counts, watermarks and outcome."""
    lake = Lake(spark, lake_dir).adopt(data_dir, SYNC_WATERMARKS)
    return load_changes(lake, Capture.read(spark, data_dir)).drop("fault")


def commit_watermarks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load active runs, then advance the watermarks of fully loaded runs and mark them completed.

    Return every watermark alongside its previous value. Watermarks never decrease.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS, SYNC_WATERMARKS)
    previous_watermarks = lake.watermarks.read().withColumnRenamed(
        "watermark_at", "previous_at"
    )
    runs = lake.runs.read().filter(has_status(*LOADING_STATUSES))
    finalize_from_checkpoints(
        lake,
        runs,
        load_changes(lake, Capture.read(spark, data_dir), explode_run_resources(runs)),
    )
    comparison = lake.watermarks.read().join(previous_watermarks, FEED_KEY, "left")
    return comparison.select(*FEED_KEY, "previous_at", "watermark_at")


def sync_to_deal_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load captured pages into the history table, register the views and return the deal report."""
    lake = Lake(spark, lake_dir)
    history = ingest_incremental(spark, data_dir, lake.root)
    # Files written by the lake are partitioned by resource, but adopted external files may mix resources.
    register_views(history, in_one_scan=lake.history.origin() is not None)
    return spark.table(REPORT_VIEW)


def replace_batches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    applications: int = 1,
) -> DataFrame:
    """Force a reload by overwriting each readable page's batch with its valid records.

    Watermarks, chain rules and the commit log are ignored. Only the reloaded batches are written. Return
    each batch's row counts before and after, and whether it was inserted, replaced or untouched.
    """
    history = Lake(spark, lake_dir).adopt(data_dir, RECORD_HISTORY).history
    capture = Capture.read(spark, data_dir)
    previous_history = history.read()
    incoming = normalize(capture.pages, capture.continuations)
    for _ in range(applications):
        incoming = history.replace(incoming)
    counts = count_by_key(
        ["batch_id"],
        rows_before=previous_history,
        rows_after=history.read(),
        delivered=incoming,
    )
    outcome = (
        when(col("delivered") == 0, "untouched")
        .when(col("rows_before") == 0, "inserted")
        .otherwise("replaced")
    )
    return counts.withColumn("outcome", outcome).drop("delivered")


def check_replace_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `replace_batches` twice in a new scratch lake and return row counts for checking idempotency."""
    return replace_batches(spark, data_dir, applications=2)
