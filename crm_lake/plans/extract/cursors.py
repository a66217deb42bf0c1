"""Resumable cursor-based pagination.

Raw responses are persisted before any processing. The saved pages are also the only checkpoint
state: a page chain resumes from the next cursor of its last saved page.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from crm_lake.operators.chains import with_first_request
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import CHAIN_KEY, LONG, TEXT
from crm_lake.sources.catalog import FETCHED_PAGES
from crm_lake.sources.fetchers import Fetcher, from_capture
from crm_lake.sources.lake import Lake, read_api_pages
from crm_lake.sources.scratch import materialize
from crm_lake.sources.table import Table


@dataclass(frozen=True)
class FetchResult:
    """The saved pages with their `outcome` (`steps`) and the final state of each chain (`ends`).

    A chain's `outcome` is 'last', 'unreadable', 'loop', or 'unanswered' with the request's `error`.
    `paused` lists the chains that still have pages to fetch.
    """

    steps: DataFrame
    ends: DataFrame
    paused: DataFrame


def _advance_cursors(
    requests: DataFrame, start_positions: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Advance each chain's `step_no` and `request_cursor` past its saved pages; add `outcome` and `error`."""
    step = col("step_no")
    cursor = col("next_cursor")
    is_success = col("error").isNull()
    outcome = (
        when(col("n_records").isNull(), "unreadable")
        .when(cursor.isNull(), "last")
        .when(col("first_request") <= step, "loop")
    )
    page = struct(step, outcome.alias("outcome"), cursor)
    end_page = coalesce(
        F.min(when(is_success & outcome.isNotNull(), page)),
        F.max(when(is_success, page)),
    )
    last_failure = F.max(when(~is_success, struct(step, "fetched_at", "error")))
    requests = with_first_request(
        skew_safe_join(
            requests, start_positions.select(*key_cols), key_cols, "left_semi"
        ),
        key_cols,
        "step_no",
    )
    chains = start_positions.join(
        requests.groupBy(*key_cols).agg(
            *alias_columns(end=end_page, failure=last_failure)
        ),
        key_cols,
        "left",
    )
    next_step = coalesce(col("end.step_no") + 1, "step_no")
    return chains.withColumns(
        {
            "step_no": next_step,
            "request_cursor": coalesce("end.next_cursor", "request_cursor"),
            "outcome": coalesce("end.outcome", lit("unanswered")),
            "error": when(col("failure.step_no") == next_step, col("failure.error")),
        }
    ).drop("end", "failure")


def fetch_missing_pages(
    page_table: Table,
    start_positions: DataFrame,
    fetch: Fetcher,
    one_round: bool = False,
) -> FetchResult:
    """Fetch and save each chain's missing pages. With `one_round`, stop at each chain's first pause.

    A chain without saved pages begins at the `step_no` and `request_cursor` of its row in `start_positions`.
    Pages before that step are not returned.
    """
    key_cols = list(page_table.layout.key)
    pending = start_positions
    while True:
        unfinished = _advance_cursors(page_table.read(), pending, key_cols).filter(
            "outcome = 'unanswered'"
        )
        paused = (
            page_table.append(fetch(unfinished.drop("outcome", "error")))
            .filter("paused")
            .select(*key_cols)
        )
        if one_round or paused.isEmpty():
            break
        pending = start_positions.join(paused, key_cols, "left_semi")

    end_positions = materialize(
        _advance_cursors(
            page_table.read(),
            start_positions.withColumn("first_step", col("step_no")),
            key_cols,
        )
    )
    step_bounds = end_positions.select(
        *key_cols, "first_step", (col("step_no") - 1).alias("last_step"), "outcome"
    )
    steps = skew_safe_join(
        page_table.read().filter("error IS NULL"), step_bounds, key_cols, "inner"
    )
    outcome = when(col("step_no") < col("last_step"), "more").otherwise(col("outcome"))
    steps = steps.filter("step_no BETWEEN first_step AND last_step").withColumn(
        "outcome", outcome
    )
    return FetchResult(
        steps, end_positions.select(*key_cols, "outcome", "error"), paused
    )


def fetch_page_chains(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    fetch: Fetcher | None = None,
) -> DataFrame:
    """Paginate through every captured chain and return one row per page reached.

    By default, responses are replayed from the capture. A step's outcome is 'more', or the reason
    pagination stopped: 'last', 'unreadable', 'loop' or 'unanswered'.
    """
    pages = read_api_pages(spark, data_dir)
    page_table = Lake(spark, lake_dir)[FETCHED_PAGES]
    start_cols = alias_columns(
        step_no=lit(0).cast(LONG), request_cursor=lit(None).cast(TEXT)
    )
    start_positions = pages.select(*CHAIN_KEY, *start_cols).distinct()
    steps = fetch_missing_pages(
        page_table, start_positions, fetch or from_capture(pages)
    ).steps
    return steps.select(
        *CHAIN_KEY, "step_no", "request_cursor", "next_cursor", "n_records", "outcome"
    )
