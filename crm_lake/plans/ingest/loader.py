"""Load steps shared by all ingestion jobs.

Tables are written in the following order so that a load is safe to interrupt at any point:

1. Pin each run's watermarks, so a retry applies the same filter as the first attempt.
2. Overwrite each page's batch of records, so writing a page is idempotent.
3. Record pages in the commit log, which determines where the next attempt resumes.
4. Advance the watermarks.
5. Mark the run as completed, only after all previous steps.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    current_timestamp,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.functions.text import batch_id
from crm_lake.operators.chains import find_chain_stops, with_is_reached
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.loading import judge_pages, kept_rows, parse_for_load
from crm_lake.operators.runs import has_status, compute_watermark_updates, with_progress
from crm_lake.schemas import CHAIN_KEY, FEED_KEY, PAGE_KEY, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import CHECKPOINTS, RUN_WATERMARKS
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import Stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Rows written by a load. `records` is backed by staged files, so read it within the staging block."""

    records: DataFrame
    commits: DataFrame
    checkpoints: DataFrame


def with_starting_watermarks(lake: Lake, chains: DataFrame) -> DataFrame:
    """Add `watermark_at` to each chain, preferring its pinned watermark over the feed's stored one."""
    pinned = (
        lake[RUN_WATERMARKS]
        .read()
        .select(*CHAIN_KEY, struct("watermark_at").alias("fixed"))
    )
    chains = chains.join(lake.watermarks.read(), FEED_KEY, "left").join(
        pinned, CHAIN_KEY, "left"
    )
    # Coalesce structs so that a pinned null is preserved rather than overridden by a later watermark.
    starting_watermark = coalesce("fixed", struct("watermark_at"))["watermark_at"]
    return chains.withColumn("watermark_at", starting_watermark).drop("fixed")


def pin_watermarks(lake: Lake, chains: DataFrame) -> DataFrame:
    """Persist each chain's starting watermark so that it stays constant until the run ends."""
    return lake[RUN_WATERMARKS].upsert(with_starting_watermarks(lake, chains))


def parse_pages(capture: Capture, page_keys: DataFrame, stage: Stage) -> DataFrame:
    """Parse the pages in `page_keys` with their `watermark_at`, and stage the result for downstream reuse."""
    selected = capture.chosen(stage(page_keys.select(*PAGE_KEY, "watermark_at")))
    return stage(parse_for_load(selected.pages, selected.continuations))


def load_chains(
    lake: Lake, capture: Capture, chains: DataFrame, stage: Stage
) -> LoadResult:
    """Load each chain from its first uncommitted page, applying its `watermark_at`."""
    progress = with_progress(
        chains, lake.commits.read().join(chains, CHAIN_KEY, "left_semi")
    )
    if lake.commits.exists():
        progress = stage(progress)
    pending_keys = (
        capture.page_keys()
        .join(progress, CHAIN_KEY)
        .filter("NOT done AND page_no >= next_page_no")
    )
    return store_chains(
        lake, parse_pages(capture, pending_keys, stage), progress, stage
    )


def store_chains(
    lake: Lake,
    parsed: DataFrame,
    progress: DataFrame,
    stage: Stage,
    is_replay: bool = False,
) -> LoadResult:
    """Write each chain's parsed pages, stopping at its end or before its first missing or invalid page."""
    validated = stage(judge_pages(parsed))
    stops = stage(find_chain_stops(validated, progress.filter("NOT done")))
    pages = stage(with_is_reached(validated, stops))
    accepted = pages.filter("is_reached")
    rejected = stage(pages.filter("NOT is_reached").select(*PAGE_KEY))
    records = store_records(lake, parsed, accepted, rejected)
    commits = commit_pages(lake, accepted, is_replay)
    checkpoints = lake[CHECKPOINTS].upsert(
        _advance_checkpoints(progress, commits, stops)
    )
    if n_failed := get_failed_chains(checkpoints).count():
        log.warning(
            "A faulty page stopped %d chains; see %s", n_failed, lake[CHECKPOINTS].path
        )
    return LoadResult(records, commits, checkpoints)


def find_uncommitted_batches(lake: Lake) -> DataFrame:
    """Return the `batch_id` of every batch that has stored rows but no commit."""
    committed = lake.commits.read().select(batch_id().alias("batch_id"))
    return (
        lake.history.read()
        .select("batch_id")
        .distinct()
        .join(committed.distinct(), "batch_id", "left_anti")
    )


def store_records(
    lake: Lake,
    parsed: DataFrame,
    accepted: DataFrame,
    rejected: DataFrame,
    candidate_batches: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each page's batch with its retained records, skipping `rejected` pages.

    Batch ids come from the validation results in `accepted`, so the records are read only for the write.
    If the caller knows every batch that may already have rows, passing `candidate_batches` avoids a history scan.
    """
    records = kept_rows(parsed, rejected)
    batches = accepted.filter("n_records > 0").select(
        *CHAIN_KEY, batch_id().alias("batch_id")
    )
    existing_batches = (
        lake.history.keys_near(batches)
        if candidate_batches is None
        else candidate_batches
    )
    # Spark underestimates the size of computed ids, so keep them on the join side that it cannot broadcast.
    lake.history.replace(
        records, keys=batches.join(existing_batches, "batch_id", "left_semi")
    )
    return records


def commit_pages(lake: Lake, accepted: DataFrame, is_replay: bool = False) -> DataFrame:
    """Write a commit log entry for each stored page, including pages with no retained records.

    Only replays can conflict with existing entries. Other loads append, so reading the log stays a plain scan.
    """
    entries = accepted.withColumn("committed_at", current_timestamp())
    return lake.commits.upsert(entries) if is_replay else lake.commits.append(entries)


def get_failed_chains(checkpoints: DataFrame) -> DataFrame:
    """Return the chains that failed on an invalid page, with its `page_no` and `fault`."""
    failed = checkpoints.filter(col("outcome") == "failed")
    return failed.select(*CHAIN_KEY, col("n_pages").alias("page_no"), "fault")


def _advance_checkpoints(
    progress: DataFrame, commits: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute each chain's checkpoint by applying the new `commits` to its pre-load `progress`."""
    commit_stats = commits.groupBy(*CHAIN_KEY).agg(
        *alias_columns(
            added_records=F.sum("n_records"),
            added_time=F.max("max_updated_at"),
            added_cursor=max_by("next_cursor", "page_no"),
        )
    )
    has_new_commits = col("added_records").isNotNull()
    chains = progress.join(stops, CHAIN_KEY, "left").join(
        commit_stats, CHAIN_KEY, "left"
    )
    return chains.withColumns(
        {
            "n_pages": coalesce("stop_at", "next_page_no"),
            "n_records": col("n_records") + or_zero("added_records"),
            "next_cursor": when(has_new_commits, col("added_cursor")).otherwise(
                col("next_cursor")
            ),
            "high_water_at": greatest("watermark_at", "max_updated_at", "added_time"),
            "outcome": coalesce("outcome", lit("done")),
        }
    )


def derive_run_outcomes(checkpoints: DataFrame) -> DataFrame:
    """Derive each run's `status` and `error` from the checkpoints of all its resources.

    A run is failed if any resource has a `fault`, completed if all resources are done, and
    running otherwise.
    """
    error = F.min(
        concat("resource", lit(" stopped at page "), "n_pages", lit(": "), "fault")
    )
    is_done = bool_and(col("outcome") == "done")
    status = (
        when(error.isNotNull(), "failed")
        .when(is_done, "completed")
        .otherwise("running")
    )
    return checkpoints.groupBy(*RUN_KEY).agg(*alias_columns(status=status, error=error))


def finalize_runs(
    lake: Lake, updated_runs: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Advance the watermarks of completed runs, then upsert and return all updated run rows."""
    completed = checkpoints.join(updated_runs.filter(has_status("completed")), RUN_KEY)
    lake.watermarks.upsert(compute_watermark_updates(completed, lake.watermarks.read()))
    return lake.runs.upsert(updated_runs)


def finalize_from_checkpoints(
    lake: Lake, runs: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Finalize the runs with the status and error from `derive_run_outcomes`."""
    return finalize_runs(
        lake,
        runs.drop("status", "error").join(derive_run_outcomes(checkpoints), RUN_KEY),
        checkpoints,
    )
