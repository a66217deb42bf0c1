"""Routine sync from the provider to the history table for all active runs.

A sync runs in rounds. Each round fetches, loads and commits a bounded number of pages per open chain,
then finalizes finished runs. As a result, records and progress are visible during a run, a long
run does not block the others, and a pause or cancellation takes effect after the current round.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.runs import has_status, explode_run_resources, with_progress
from crm_lake.plans.extract.live import discard_fetched, extract_chains, create_fetcher
from crm_lake.plans.ingest.loader import (
    finalize_from_checkpoints,
    pin_watermarks,
    load_chains,
    get_failed_chains,
)
from crm_lake.plans.ingest.recovery import SYNC_TABLES, finalize_stopping_runs
from crm_lake.schemas import CHAIN_KEY, LOADING_STATUSES, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import API_PAGES, ASSOCIATION_PAGES, CHECKPOINTS
from crm_lake.sources.fetchers import Fetcher, FetchPage
from crm_lake.sources.lake import Lake
from crm_lake.sources.page_files import quarantine_pages
from crm_lake.sources.scratch import materialize, staging


def _read_active_runs(lake: Lake) -> DataFrame:
    """Read the runs that currently have a loading status in the run table."""
    return lake.runs.read().filter(has_status(*LOADING_STATUSES))


def _load_round(lake: Lake, chains: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch, persist and load each chain's next pages, and return the chains that need another round."""
    extraction = extract_chains(lake, chains, fetcher, one_round=True)
    fetched = extraction.capture()
    listings = extraction.lists
    continuations = lake[ASSOCIATION_PAGES].upsert(fetched.continuations)
    capture = Capture(lake[API_PAGES].upsert(fetched.pages), continuations)
    with staging(lake.spark) as stage:
        checkpoints = load_chains(
            lake, capture, pin_watermarks(lake, chains), stage
        ).checkpoints
    quarantine_pages(lake, capture, get_failed_chains(checkpoints))

    # A chain still waiting for a page after fetching has ended will never receive it, so record a fault.
    waiting = checkpoints.filter("outcome = 'waiting'")
    stop_reasons = listings.ends.select(
        *CHAIN_KEY, coalesce("error", "outcome").alias("fault")
    )
    stalled = waiting.join(listings.paused, CHAIN_KEY, "left_anti")
    lake[CHECKPOINTS].upsert(stalled.drop("fault").join(stop_reasons, CHAIN_KEY))
    return materialize(
        chains.join(waiting.join(listings.paused, CHAIN_KEY), CHAIN_KEY, "left_semi")
    )


def sync(lake: Lake, fetcher: Fetcher) -> DataFrame:
    """Fetch and load the lake's active runs until each is completed, failed, paused or cancelled."""
    runs = _read_active_runs(lake)
    pending = explode_run_resources(runs)
    while not pending.isEmpty():
        remaining = _load_round(lake, pending, fetcher)
        active_runs = _read_active_runs(lake)
        finished = materialize(
            active_runs.join(pending, RUN_KEY, "left_semi").join(
                remaining, RUN_KEY, "left_anti"
            )
        )
        finalize_from_checkpoints(
            lake,
            finished,
            materialize(lake[CHECKPOINTS].read().join(finished, RUN_KEY, "left_semi")),
        )
        pending = remaining.join(active_runs, RUN_KEY, "left_semi")
    finalize_stopping_runs(lake, lake.runs.read())
    discard_fetched(lake, runs)

    totals = with_progress(explode_run_resources(runs), lake.commits.read()).groupBy(
        *RUN_KEY
    )
    totals = totals.agg(
        *alias_columns(n_pages=F.sum("n_pages"), n_records=F.sum("n_records"))
    )
    return lake.runs.read().select(*RUN_KEY, "status", "error").join(totals, RUN_KEY)


def sync_runs(
    spark: SparkSession,
    data_dir: str,
    provider: FetchPage | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Fetch every active run from the provider, load changed records and advance the watermarks.

    A run fails on an invalid page or an unrecoverable request error, but keeps the data already written.
    Invalid pages are quarantined and refetched when the run is resumed. After a crash,
    rerunning the job resumes from the last saved page. Pages are retained in the lake for scans
    and audits. Without a `provider`, the sync replays the traffic recorded in `data_dir`.
    """
    return sync(
        Lake(spark, lake_dir).adopt(data_dir, *SYNC_TABLES),
        create_fetcher(spark, data_dir, provider),
    )
