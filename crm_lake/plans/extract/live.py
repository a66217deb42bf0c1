"""Extract each run's requested resources, then the remaining pages of its deal-company associations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.associations import continuation_cursor
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.pages import explode_pages, parse_pages, record_id
from crm_lake.operators.records import filter_resources
from crm_lake.operators.runs import has_status, explode_run_resources, with_progress
from crm_lake.plans.extract.cursors import FetchResult, fetch_missing_pages
from crm_lake.plans.extract.retries import provider_call_retries
from crm_lake.schemas import (
    CHAIN_KEY,
    CONTINUATIONS,
    LISTED_DEAL_KEY,
    LOADING_STATUSES,
    LONG,
    PAGES,
    RUN_KEY,
)
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import FETCHED_CONTINUATIONS, FETCHED_PAGES, SCAN_RUNS
from crm_lake.sources.fetchers import (
    Fetcher,
    FetchPage,
    from_recording,
    create_paginated_fetcher,
)
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import materialize


@dataclass(frozen=True)
class ExtractionResult:
    """The fetched resource pages (`lists`) and deal-company association pages (`companies`) of a set of runs."""

    lists: FetchResult
    companies: FetchResult

    def capture(self) -> Capture:
        """Return the fetched pages as a `Capture` for loading."""
        continuations = self.companies.steps.withColumnRenamed(
            "step_no", "assoc_page_no"
        )
        return Capture(
            _as_pages(self.lists), continuations.select(*CONTINUATIONS.names)
        )

    def report(self) -> DataFrame:
        """Return fetch counts, the chain outcome and any blocking error per run and resource."""
        page_counts = self.lists.steps.groupBy(*CHAIN_KEY)
        page_counts = page_counts.agg(
            *alias_columns(n_pages=count("*"), n_records=F.sum("n_records"))
        )
        continuation_counts = self.companies.steps.groupBy(
            *RUN_KEY, lit("deals").alias("resource")
        )
        continuation_counts = continuation_counts.agg(
            count("*").alias("n_continuations")
        )
        chains = self.lists.ends.join(page_counts, CHAIN_KEY, "left").join(
            continuation_counts, CHAIN_KEY, "left"
        )
        return transform_columns(
            chains, or_zero, "n_pages", "n_records", "n_continuations"
        )


def _as_pages(listings: FetchResult) -> DataFrame:
    pages = listings.steps.withColumnsRenamed(
        {"step_no": "page_no", "fetched_at": "extracted_at"}
    )
    return pages.select(*PAGES.names)


def _get_resume_positions(chains: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each unfinished chain with the step and cursor that follow its last commit."""
    chains = with_progress(chains, commits).filter("NOT done")
    start_cols = alias_columns(
        step_no=col("next_page_no"), request_cursor=col("next_cursor")
    )
    return chains.select(*CHAIN_KEY, "page_size", *start_cols)


def _get_deals_to_paginate(pages: DataFrame) -> DataFrame:
    """Return the deals that have more company associations to fetch, each with its continuation cursor."""
    records = explode_pages(parse_pages(filter_resources(pages, "deals")))
    deals = records.withColumns(
        {"deal_id": record_id("record"), "request_cursor": continuation_cursor()}
    )
    deals = deals.dropna(subset=["deal_id", "request_cursor"]).groupBy(*LISTED_DEAL_KEY)
    return deals.agg(
        *alias_columns(
            step_no=lit(0).cast(LONG), request_cursor=F.min("request_cursor")
        )
    )


def create_fetcher(
    spark: SparkSession, data_dir: str, provider: FetchPage | None
) -> Fetcher:
    """Create a fetcher that calls `provider` or, without one, replays the pages and failed calls in `data_dir`."""
    if provider:
        return create_paginated_fetcher(provider)
    failed_calls = provider_call_retries(spark, data_dir).filter(
        col("outcome").isin("exhausted", "refused")
    )
    error = coalesce(concat(lit("HTTP "), "last_status"), lit("no connection"))
    return from_recording(
        Capture.read(spark, data_dir),
        materialize(failed_calls.withColumn("error", error)),
    )


def extract_chains(
    lake: Lake, chains: DataFrame, fetch: Fetcher, one_round: bool = False
) -> ExtractionResult:
    """Fetch and save the chains' pages, skipping those already committed or saved."""
    start_positions = materialize(_get_resume_positions(chains, lake.commits.read()))
    listings = fetch_missing_pages(
        lake[FETCHED_PAGES], start_positions, fetch, one_round
    )
    deals = materialize(_get_deals_to_paginate(_as_pages(listings)))
    return ExtractionResult(
        listings, fetch_missing_pages(lake[FETCHED_CONTINUATIONS], deals, fetch)
    )


def discard_fetched(lake: Lake, runs: DataFrame) -> None:
    """Delete the runs' saved pages so that any uncommitted pages are fetched again."""
    for table in (lake[FETCHED_CONTINUATIONS], lake[FETCHED_PAGES]):
        table.rewrite(table.read().join(runs, RUN_KEY, "left_anti"))


def fetch_live_provider(
    spark: SparkSession,
    data_dir: str,
    provider: FetchPage | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Fetch all resources and company continuations of the active runs, and report on each chain.

    Pages are saved but not loaded; a later `sync_runs` on the same lake loads them.
    Without a `provider`, the job replays the traffic recorded in `data_dir`.
    """
    lake = Lake(spark, lake_dir).adopt(data_dir, SCAN_RUNS)
    chains = explode_run_resources(
        lake.runs.read().filter(has_status(*LOADING_STATUSES))
    )
    return extract_chains(
        lake, chains, create_fetcher(spark, data_dir, provider)
    ).report()
