"""Backfill multiple captured runs per tenant, with the same result as loading them sequentially.

Loading run by run would take as many passes as the busiest tenant has runs. Instead, all pages
are parsed once, each run's starting watermarks are derived from one summary row per chain, and
all runs are then stored in a single load.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    lit,
    timestamp_millis,
    when,
)

from crm_lake.functions.times import LAST_MS
from crm_lake.operators.chains import find_chain_stops, with_is_reached
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.loading import judge_pages
from crm_lake.operators.ordered import OrderedGroups, max_before
from crm_lake.operators.runs import (
    compute_watermark_updates,
    explode_run_resources,
    candidate_watermark,
    with_progress,
)
from crm_lake.plans.ingest.loader import pin_watermarks, parse_pages, store_chains
from crm_lake.schemas import CHAIN_KEY, COMMITS, FEED_KEY, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import RUN_WATERMARKS, SCAN_RUNS, SYNC_WATERMARKS
from crm_lake.sources.lake import Lake, read_table
from crm_lake.sources.scratch import Stage, materialize, staging
from crm_lake.sources.table import create_empty_df


def _with_initial_progress(chains: DataFrame) -> DataFrame:
    return with_progress(chains, create_empty_df(chains.sparkSession, COMMITS))


def _get_completion_criteria(
    parsed_pages: DataFrame, chains: DataFrame, stage: Stage
) -> DataFrame:
    """Return each chain's completion criteria and latest update timestamp (`newest`).

    A chain completes if `can_end` is true and its watermark exceeds `must_pass`, when set. The watermark
    affects completion only by filtering out records without an id.
    """
    max_watermark_pages = parsed_pages.withColumn(
        "watermark_at", timestamp_millis(lit(LAST_MS + 1))
    )
    validated_pages = stage(judge_pages(max_watermark_pages))
    chain_stops = stage(
        find_chain_stops(validated_pages, _with_initial_progress(chains))
    )
    timestamps = (
        with_is_reached(validated_pages, chain_stops)
        .filter("is_reached")
        .groupBy(*CHAIN_KEY)
    )
    timestamps = timestamps.agg(
        *alias_columns(
            must_pass=F.max("last_without_id"), newest=F.max("max_updated_at")
        )
    )
    completion_flags = chain_stops.select(
        *CHAIN_KEY, (col("outcome") == "done").alias("can_end")
    )
    return chains.join(completion_flags, CHAIN_KEY).join(timestamps, CHAIN_KEY, "left")


def _with_completion(chains: DataFrame) -> DataFrame:
    is_watermark_sufficient = coalesce(
        col("watermark_at") > col("must_pass"), col("must_pass").isNull()
    )
    run_window = Window.partitionBy(*RUN_KEY)
    return chains.withColumn(
        "run_completed",
        bool_and(col("can_end") & is_watermark_sufficient).over(run_window),
    )


def propagate_watermarks(completion_criteria: DataFrame) -> DataFrame:
    """Advance each chain's `watermark_at` using earlier runs' candidate watermarks, and add `run_completed`.

    A higher watermark can only help a run to complete, and a completed run can only raise later
    watermarks. This fixed-point iteration therefore converges to the sequential result, and needs more
    than one pass only when a run's completion depends on an earlier run's watermark.
    """
    chains = materialize(_with_completion(completion_criteria))
    candidate = when(col("run_completed"), candidate_watermark("newest"))
    while True:
        propagated = (
            OrderedGroups.of(chains, FEED_KEY, ["created_at", "scan_id"])
            .with_columns(best_offer=max_before(candidate))
            .rows()
            .withColumn("watermark_at", greatest("watermark_at", "best_offer"))
            .withColumnRenamed("run_completed", "was_completed")
        )
        updated = materialize(_with_completion(propagated.drop("best_offer")))
        chains = updated.drop("was_completed")
        if updated.filter("run_completed != was_completed").isEmpty():
            return chains


def replay_runs(lake: Lake, capture: Capture, runs: DataFrame) -> DataFrame:
    """Load each run's requested resources in run creation order, and return one row per run and resource."""
    chains = pin_watermarks(lake, explode_run_resources(runs))
    with staging(lake.spark) as stage:
        # Watermarks never decrease, so records filtered out by the stored watermark are never needed.
        parsed_pages = parse_pages(
            capture, capture.page_keys().join(chains, CHAIN_KEY), stage
        )
        creation_times = runs.select(*RUN_KEY, "created_at")
        resolved_chains = propagate_watermarks(
            _get_completion_criteria(parsed_pages, chains, stage).join(
                creation_times, RUN_KEY
            )
        )
        chains = lake[RUN_WATERMARKS].upsert(resolved_chains)
        parsed_pages = parsed_pages.drop("watermark_at").join(chains, CHAIN_KEY)
        checkpoints = store_chains(
            lake, parsed_pages, _with_initial_progress(chains), stage, is_replay=True
        ).checkpoints
    loaded_chains = checkpoints.join(resolved_chains.drop("watermark_at"), CHAIN_KEY)
    lake.watermarks.upsert(
        compute_watermark_updates(
            loaded_chains.filter("run_completed"), lake.watermarks.read()
        )
    )
    return loaded_chains.select(
        *CHAIN_KEY, "watermark_at", "n_records", "run_completed"
    )


def ingest_runs_in_order(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill all captured runs, filtering each by the watermarks set by earlier runs.

    Returns the starting watermark, retained record count and run completion flag per run and
    resource. Records from incomplete runs remain stored.
    """
    capture = Capture.read(spark, data_dir)
    runs = read_table(spark, data_dir, SCAN_RUNS).join(
        capture.chains(), RUN_KEY, "left_semi"
    )
    return replay_runs(
        Lake(spark, lake_dir).adopt(data_dir, SYNC_WATERMARKS), capture, runs
    )
