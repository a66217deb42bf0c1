"""Validate pagination chains. A chain can be very large, so no operator windows over a whole chain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.schemas import CHAIN_KEY


def with_first_request(
    pages: DataFrame, chain_keys: Sequence[str], page_no_column: str
) -> DataFrame:
    """Add `first_request`: the lowest page number that requested this page's next cursor."""
    requests = pages.groupBy(*chain_keys, col("request_cursor").alias("next_cursor"))
    return skew_safe_join(
        pages,
        requests.agg(F.min(page_no_column).alias("first_request")),
        [*chain_keys, "next_cursor"],
    )


def find_chain_stops(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Find where each chain in `starts` stops when followed from its `next_page_no`.

    `pages` must have one row per page from that point on, with `next_cursor` and a nullable `fault`.
    Returns `stop_at`, the exclusive upper bound on page numbers, and an `outcome`: 'done' after a
    page with no next cursor, 'failed' at an invalid page (with its `fault`), or 'waiting' at a
    missing page.
    """
    page_no, fault = col("page_no"), col("fault")
    false_lit = lit(False)
    null_fault = lit(None).cast("string")
    # Each page emits a marker for its own page number and another for the next.
    current_marker = alias_columns(
        stop_at=page_no, present=lit(True), past_end=false_lit, fault=fault
    )
    next_marker = alias_columns(
        stop_at=page_no + 1,
        present=false_lit,
        past_end=col("next_cursor").isNull(),
        fault=null_fault,
    )
    start_marker = alias_columns(
        stop_at=col("next_page_no"),
        present=false_lit,
        past_end=false_lit,
        fault=null_fault,
    )
    page_states = (
        pages.select(
            *CHAIN_KEY, inline(array(struct(*current_marker), struct(*next_marker)))
        )
        .unionByName(starts.select(*CHAIN_KEY, *start_marker))
        .groupBy(*CHAIN_KEY, "stop_at")
        .agg(
            *alias_columns(
                present=F.max("present"), past_end=F.max("past_end"), fault=F.max(fault)
            )
        )
    )
    past_end = col("past_end")
    outcome = (
        when(past_end, "done")
        .when(fault.isNotNull(), "failed")
        .when(~col("present"), "waiting")
    )
    stop = struct(
        "stop_at", *alias_columns(outcome=outcome, fault=when(~past_end, fault))
    )
    stops = (
        page_states.filter(outcome.isNotNull())
        .groupBy(*CHAIN_KEY)
        .agg(F.min(stop).alias("stop"))
    )
    return stops.select(*CHAIN_KEY, "stop.*")


def with_is_reached(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `is_reached`: whether the page number is below its chain's `stop_at`."""
    joined_df = pages.join(stops.select(*CHAIN_KEY, "stop_at"), CHAIN_KEY)
    return joined_df.withColumn("is_reached", col("page_no") < col("stop_at")).drop(
        "stop_at"
    )
