"""Load captured runs that received a pause or cancel command during extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.runs import has_status, explode_run_resources
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.ingest.loader import derive_run_outcomes, finalize_runs
from crm_lake.plans.ingest.loads import load_changes
from crm_lake.schemas import CHAIN_KEY, FEED_KEY, LOADING_STATUSES, PAGE_KEY, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import RUN_COMMANDS, SCAN_RUNS, SYNC_WATERMARKS
from crm_lake.sources.lake import Lake, read_table
from crm_lake.sources.scratch import materialize


def get_stop_requests(commands: DataFrame) -> DataFrame:
    """Return the first stop request time and `is_cancelled` for each run paused or cancelled by its own tenant."""
    stop_requests = commands.filter(col("command").isin("pause", "cancel")).groupBy(
        *RUN_KEY
    )
    return stop_requests.agg(
        *alias_columns(
            stopped_at=F.min("requested_at"),
            is_cancelled=bool_or(col("command") == "cancel"),
        )
    )


def load_until_stopped(lake: Lake, capture: Capture, commands: DataFrame) -> DataFrame:
    """Load active runs, excluding pages extracted after a stop request. Returns one row per run and resource."""
    runs = lake.runs.read().filter(has_status(*LOADING_STATUSES))
    stop_requests = materialize(get_stop_requests(commands))
    page_timestamps = skew_safe_join(
        capture.pages.select(*PAGE_KEY, "extracted_at"), stop_requests, RUN_KEY, "inner"
    )
    excluded_keys = materialize(
        page_timestamps.filter("extracted_at > stopped_at").select(*PAGE_KEY).distinct()
    )
    filtered_capture = Capture(
        capture.pages.join(excluded_keys, PAGE_KEY, "left_anti"), capture.continuations
    )
    checkpoints = load_changes(lake, filtered_capture, explode_run_resources(runs))

    waiting_chains = checkpoints.filter("outcome = 'waiting'").withColumnRenamed(
        "n_pages", "page_no"
    )
    blocked_runs = (
        waiting_chains.join(excluded_keys, PAGE_KEY)
        .select(*RUN_KEY, lit(True).alias("is_held"))
        .distinct()
    )
    status = (
        when(has_status("completed"), "completed")
        .when(col("is_cancelled"), "cancelled")
        .when(has_status("failed") & col("is_held").isNull(), "failed")
        .when(col("stopped_at").isNotNull(), "paused")
        .otherwise("running")
    )
    outcomes = (
        derive_run_outcomes(checkpoints)
        .join(stop_requests, RUN_KEY, "left")
        .join(blocked_runs, RUN_KEY, "left")
    )
    outcomes = outcomes.select(
        *RUN_KEY,
        *alias_columns(status=status, error=when(status == "failed", col("error")))
    )
    finalized_runs = finalize_runs(
        lake,
        materialize(runs.drop("status", "error").join(outcomes, RUN_KEY)),
        checkpoints,
    )
    chains = (
        checkpoints.drop("watermark_at")
        .join(finalized_runs, RUN_KEY)
        .join(lake.watermarks.read(), FEED_KEY, "left")
    )
    return chains.select(
        *CHAIN_KEY, "status", "n_pages", "n_records", "next_cursor", "watermark_at"
    )


def interrupt_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the active runs up to their first pause or cancel command, which takes effect at a page boundary.

    A stopped run does not advance watermarks but keeps its commits, so a paused run can be resumed.
    A run that extracted all its pages before the command still completes. Returns each resource's
    progress, with the updated run status and resulting watermark.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS, SYNC_WATERMARKS)
    return load_until_stopped(
        lake, Capture.read(spark, data_dir), read_table(spark, data_dir, RUN_COMMANDS)
    )
