"""Consistency checks across runs, the commit journal, watermarks and record history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.functions.text import batch_id
from crm_lake.functions.times import days_between, timestamp_literal
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.ordered import OrderedGroups, max_before
from crm_lake.operators.runs import (
    has_status,
    explode_run_resources,
    visible_runs,
    candidate_watermark,
    with_progress,
)
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.defaults import REPORTING_TIME
from crm_lake.schemas import (
    CHAIN_KEY,
    FEED_KEY,
    FINISHED_STATUSES,
    LOADING_STATUSES,
    REMOVED,
    RESUMABLE_STATUSES,
)
from crm_lake.sources.catalog import (
    PAGE_COMMITS,
    RECORD_HISTORY,
    RUN_REMOVALS,
    SCAN_RUNS,
    SYNC_WATERMARKS,
)
from crm_lake.sources.lake import read_tables


def plan_restart(
    runs: DataFrame, commits: DataFrame, watermarks: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the resume point for each unfinished resource of a loading or resumable run."""
    chains = with_progress(
        explode_run_resources(
            runs.filter(has_status(*LOADING_STATUSES, *RESUMABLE_STATUSES))
        ),
        commits,
    )
    next_batches = chains.filter(~col("done")).withColumn(
        "batch_id", batch_id("next_page_no")
    )
    stored_counts = history.groupBy("batch_id").agg(count("*").alias("leftover_rows"))
    next_batches = next_batches.join(stored_counts, "batch_id", "left").join(
        watermarks, FEED_KEY, "left"
    )
    return transform_columns(next_batches, or_zero, "leftover_rows").select(
        *CHAIN_KEY,
        "next_page_no",
        col("next_cursor").alias("request_cursor"),
        "batch_id",
        "leftover_rows",
        "watermark_at",
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page, cursor, batch and watermark needed to restart each unfinished resource.

    No data is loaded. `leftover_rows` counts rows of the next page that were written but not committed,
    which the restart will replace.
    """
    runs = visible_runs(*read_tables(spark, data_dir, SCAN_RUNS, RUN_REMOVALS))
    state_tables = read_tables(
        spark, data_dir, PAGE_COMMITS, SYNC_WATERMARKS, RECORD_HISTORY
    )
    return plan_restart(runs, *state_tables)


def find_inconsistent_batches(commits: DataFrame, history: DataFrame) -> DataFrame:
    """Return batches that are 'uncommitted', or have fewer ('short') or more ('surplus') rows than were committed."""
    key = [*CHAIN_KEY, "batch_id"]
    committed_counts = commits.groupBy(*CHAIN_KEY, batch_id().alias("batch_id")).agg(
        *alias_columns(page_no=F.max("page_no"), committed_rows=F.max("n_records"))
    )
    stored_counts = history.groupBy(*key).agg(count("*").alias("stored_rows"))
    batches = transform_columns(
        committed_counts.join(stored_counts, key, "full"), or_zero, "stored_rows"
    )
    expected = col("committed_rows")
    actual = col("stored_rows")
    problem = (
        when(expected.isNull(), "uncommitted")
        .when(actual < expected, "short")
        .when(actual > expected, "surplus")
    )
    return batches.withColumn("problem", problem).filter(col("problem").isNotNull())


def commit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose stored row counts do not match the commit journal.

    `problem` is 'uncommitted' for rows without a commit, and 'short' or 'surplus' for too few or too
    many rows. `replace_batches` rebuilds these batches from their source pages.
    """
    return find_inconsistent_batches(
        *read_tables(spark, data_dir, PAGE_COMMITS, RECORD_HISTORY)
    )


def find_inconsistent_watermarks(
    runs: DataFrame, commits: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return feeds whose stored watermark differs from the one derived from their completed runs."""
    latest_updates = commits.groupBy(*CHAIN_KEY).agg(
        F.max("max_updated_at").alias("newest")
    )
    chains = explode_run_resources(runs.filter(has_status("completed"))).join(
        latest_updates, CHAIN_KEY
    )
    expected_watermarks = chains.groupBy(*FEED_KEY).agg(
        F.max(candidate_watermark("newest")).alias("expected_at")
    )
    feeds = watermarks.withColumnRenamed("watermark_at", "stored_at").join(
        expected_watermarks, FEED_KEY, "full"
    )
    stored = col("stored_at")
    expected = col("expected_at")
    problem = (
        when(stored.isNull(), "missing")
        .when(expected.isNull(), "unexplained")
        .when(stored < expected, "behind")
        .otherwise("ahead")
    )
    return feeds.filter(~stored.eqNullSafe(expected)).withColumn("problem", problem)


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute watermarks from completed runs and list stored ones that are missing or incorrect.

    A watermark that is 'ahead' or 'unexplained' may cause changes to be skipped. One that is 'behind' or
    'missing' only causes unnecessary reloads.
    """
    tables = read_tables(spark, data_dir, SCAN_RUNS, PAGE_COMMITS, SYNC_WATERMARKS)
    return find_inconsistent_watermarks(*tables)


def freshness_by_feed(
    runs: DataFrame, watermarks: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Return each feed's last completed run time, failure count since then, and latest run status."""
    now = timestamp_literal(as_of)
    created_at = col("created_at")
    last_completed_at = col("last_completed_at")
    chains = explode_run_resources(runs.filter(created_at < now))
    completed = chains.filter(has_status("completed")).groupBy(*FEED_KEY)
    chains = skew_safe_join(
        chains, completed.agg(F.max(created_at).alias("last_completed_at")), FEED_KEY
    )
    newest_first = struct((-unix_micros(created_at)).alias("age"), "scan_id")
    feeds = chains.groupBy(*FEED_KEY, last_completed_at).agg(
        *alias_columns(
            age_seconds=call_function(
                "div", unix_micros(now) - unix_micros(last_completed_at), lit(1_000_000)
            ),
            n_failed_since=count_if(
                has_status("failed")
                & (last_completed_at.isNull() | (created_at > last_completed_at))
            ),
            latest_status=min_by("status", newest_first),
        )
    )
    return feeds.join(watermarks, FEED_KEY, "left")


def sync_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | str = REPORTING_TIME
) -> DataFrame:
    """Report how long ago each tenant's resources were last synced, and how many runs have failed since.

    Only runs created before `as_of` are included. `age_seconds` is measured from the creation of the last
    completed run, because the data is only known to be complete up to that time.
    """
    return freshness_by_feed(
        *read_tables(spark, data_dir, SCAN_RUNS, SYNC_WATERMARKS), as_of
    )


def spacing_by_chain(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each chain's idle time or overlap relative to the most recently active earlier run of its feed."""
    chains = explode_run_resources(runs.filter(~has_status(REMOVED)))
    last_commits = commits.groupBy(*CHAIN_KEY).agg(
        F.max("committed_at").alias("committed_at")
    )
    activity_cols = alias_columns(
        is_unfinished=~has_status(*FINISHED_STATUSES),
        last_at=greatest("created_at", "committed_at"),
    )
    feeds = OrderedGroups.of(
        chains.join(last_commits, CHAIN_KEY, "left"),
        FEED_KEY,
        ["created_at", "scan_id"],
        sized_by=chains,
    )
    with_earlier_run = feeds.with_columns(
        earlier=max_before(struct(*activity_cols, "scan_id"))
    ).rows()
    overlaps = col("earlier.is_unfinished") | (
        col("earlier.last_at") >= col("created_at")
    )
    spacing_cols = alias_columns(
        earlier_scan_id=col("earlier.scan_id"),
        idle_days=when(~overlaps, days_between("earlier.last_at", "created_at")),
        is_overlapping=overlaps,
    )
    return with_earlier_run.filter("earlier IS NOT NULL").select(
        *CHAIN_KEY, "status", "created_at", *spacing_cols
    )


def run_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each resource was idle before a run, and flag runs that overlapped an earlier one.

    Overlapping runs race to update the watermark. The first run of each resource is omitted.
    """
    return spacing_by_chain(*read_tables(spark, data_dir, SCAN_RUNS, PAGE_COMMITS))
