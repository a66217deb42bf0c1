"""Resume crashed, failed or paused runs without reloading committed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.runs import (
    with_resource_conflicts,
    has_status,
    filter_by_values,
    explode_run_resources,
)
from crm_lake.plans.ingest.loader import (
    LoadResult,
    finalize_from_checkpoints,
    pin_watermarks,
    load_chains,
)
from crm_lake.schemas import (
    LOADING_STATUSES,
    PAGE_KEY,
    RESUMABLE_STATUSES,
    RUN_KEY,
    STOP_TRANSITIONS,
)
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import (
    PAGE_COMMITS,
    RECORD_HISTORY,
    REFUSED_RUNS,
    SCAN_RUNS,
    SYNC_WATERMARKS,
)
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import Stage, materialize, staging

SYNC_TABLES = (RECORD_HISTORY, SCAN_RUNS, PAGE_COMMITS, SYNC_WATERMARKS)


def continue_runs(
    lake: Lake, capture: Capture, runs: DataFrame, stage: Stage
) -> LoadResult:
    """Load each resource of the given runs, starting at its first uncommitted page."""
    return load_chains(
        lake, capture, pin_watermarks(lake, explode_run_resources(runs)), stage
    )


def finalize_stopping_runs(lake: Lake, runs: DataFrame) -> DataFrame:
    """Transition pausing and cancelling runs to paused and cancelled, and return the updated rows."""
    return lake.runs.upsert(
        runs.filter(has_status(*STOP_TRANSITIONS)).replace(
            STOP_TRANSITIONS, subset="status"
        )
    )


def recover(lake: Lake, capture: Capture) -> DataFrame:
    """Continue active runs and finalize pending pauses and cancellations. Return one row per affected run."""
    all_runs = lake.runs.read()
    active_runs = all_runs.filter(has_status(*LOADING_STATUSES))
    with staging(lake.spark) as stage:
        result = continue_runs(lake, capture, active_runs, stage)
    runs = finalize_from_checkpoints(lake, active_runs, result.checkpoints).union(
        finalize_stopping_runs(lake, all_runs)
    )

    load_stats = result.commits.groupBy(*RUN_KEY)
    load_stats = load_stats.agg(
        *alias_columns(pages_loaded=count("*"), records_loaded=F.sum("n_records"))
    )
    history_counts = (
        lake.history.read().groupBy(*RUN_KEY).agg(count("*").alias("stored_rows"))
    )
    count_cols = ["pages_loaded", "records_loaded", "stored_rows"]
    runs = runs.join(load_stats, RUN_KEY, "left").join(history_counts, RUN_KEY, "left")
    return transform_columns(runs, or_zero, *count_cols).select(
        "scan_id", "tenant_id", "status", *count_cols
    )


def recover_interrupted_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recover from a crash and return each affected run's new status and load counts.

    In-progress runs are read from the run table, and their resume points from the commit log. Any batch
    that was written but not committed is overwritten.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, *SYNC_TABLES)
    return recover(lake, Capture.read(spark, data_dir))


def resume(lake: Lake, capture: Capture, run: str | None = None) -> DataFrame:
    """Resume one or all paused or failed runs. Return one row per newly written record."""
    all_runs = lake.runs.read()
    resumable_runs = filter_by_values(all_runs, scan_id=run).filter(
        has_status(*RESUMABLE_STATUSES)
    )
    conflicting_runs = lake[REFUSED_RUNS].rewrite(
        with_resource_conflicts(resumable_runs, all_runs)
    )
    runs = resumable_runs.join(conflicting_runs, RUN_KEY, "left_anti")
    with staging(lake.spark) as stage:
        result = continue_runs(lake, capture, runs, stage)
        finalize_from_checkpoints(lake, runs, result.checkpoints)
        return materialize(
            result.records.select(*PAGE_KEY, "pos", "id", "updated_at", "batch_id")
        )


def resume_stopped_runs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Resume paused and failed runs from their last commit and return the records they add.

    Two runs must not advance the same watermark concurrently. A run that shares a resource with another
    unfinished run is therefore rejected and listed in the lake's `refused_runs` table.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, *SYNC_TABLES)
    return resume(lake, Capture.read(spark, data_dir), run)
