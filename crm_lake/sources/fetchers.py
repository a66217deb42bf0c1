"""Page fetchers for cursor-based pagination.

A fetcher is a function from DataFrame to DataFrame. Its input has one row per unfinished chain, with
the `step_no` and `request_cursor` to resume from. Its output has the pages fetched from that point:
the chain key followed by the `FETCHED` columns.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.pages import parse_page_metadata
from crm_lake.operators.paths import walk_paths
from crm_lake.operators.skew import first_row_per_group
from crm_lake.schemas import (
    CALL_KEY,
    CHAIN_KEY,
    FETCHED,
    LISTED_DEAL_KEY,
    TEXT,
    columns,
)
from crm_lake.session import configure_session
from crm_lake.sources.capture import Capture
from crm_lake.sources.scratch import materialize

Fetcher = Callable[[DataFrame], DataFrame]
FetchPage = Callable[[Mapping[str, Any]], str | None]


def from_capture(
    pages: DataFrame,
    chain_key: Sequence[str] = tuple(CHAIN_KEY),
    page_no_col: str = "page_no",
) -> Fetcher:
    """Create a fetcher that replays captured pages, using the lowest `page_no_col` for each chain and cursor.

    If `pages` has an `error` column, a non-null value marks a failed request.
    """
    chain_key, page_key = list(chain_key), [*chain_key, "node"]
    pages = (
        pages
        if "error" in pages.columns
        else pages.withColumn("error", lit(None).cast(TEXT))
    )
    pages = pages.withColumns(
        {"node": col(page_no_col), "body": when(col("error").isNull(), col("body"))}
    )

    def fetch(chains: DataFrame) -> DataFrame:
        start_cursors = chains.select(
            *chain_key,
            *alias_columns(first_step=col("step_no"), start=col("request_cursor")),
        )
        responses = materialize(
            first_row_per_group(
                parse_page_metadata(pages), [*chain_key, "request_cursor"], ["node"]
            )
        )
        successor_cols = alias_columns(
            next_cursor=col("request_cursor"), successor=col("node")
        )
        edges = materialize(
            responses.join(start_cursors, chain_key)
            .join(
                responses.select(*chain_key, *successor_cols),
                [*chain_key, "next_cursor"],
                "left",
            )
            .withColumn("is_start", col("request_cursor").eqNullSafe(col("start")))
        )
        reachable_pages = edges.join(walk_paths(edges, chain_key), page_key)
        return reachable_pages.join(
            pages.select(*page_key, "body").dropDuplicates(page_key), page_key
        ).withColumns(
            {
                "step_no": col("first_step") + col("distance"),
                "fetched_at": col("extracted_at"),
                "n_records": col("n_listed"),
                "paused": lit(False),
            }
        )

    return fetch


def from_recording(capture: Capture, failed_calls: DataFrame) -> Fetcher:
    """Create a fetcher that replays list and association pages, injecting the errors in `failed_calls`."""
    call_key = struct(*CALL_KEY).alias("call")
    pages = (
        capture.pages.select("*", call_key)
        .join(failed_calls.select(call_key, "error"), "call", "left")
        .drop("call")
    )
    continuations = capture.continuations.withColumns(
        {"resource": lit("deals"), "extracted_at": col("fetched_at")}
    )
    fetch_lists = from_capture(pages)
    fetch_associations = from_capture(continuations, LISTED_DEAL_KEY, "assoc_page_no")
    return lambda chains: (
        fetch_associations(chains)
        if "deal_id" in chains.columns
        else fetch_lists(chains)
    )


def create_paginated_fetcher(
    fetch_page: FetchPage, pages_per_save: int = 500, n_partitions: int | None = None
) -> Fetcher:
    """Create a fetcher that calls `fetch_page(request)` on executors, with chains spread over `n_partitions`.

    A chain pauses after `pages_per_save` pages and resumes once they are saved, which limits how much
    is refetched after an executor failure. A `ConnectionError` stops only the affected chain.
    """

    def fetch(chains: DataFrame) -> DataFrame:
        spark = configure_session(chains.sparkSession)
        schema = columns(*chains.drop("step_no", "request_cursor").schema, *FETCHED)
        arrow_schema = to_arrow_schema(schema)

        def fetch_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                for page in _paginate(fetch_page, request, pages_per_save):
                    yield pa.RecordBatch.from_pylist([page], arrow_schema)

        repartitioned = chains.repartition(
            n_partitions or spark.sparkContext.defaultParallelism, *chains.columns
        )
        return repartitioned.mapInArrow(fetch_chains, schema)

    return fetch


def _paginate(fetch_page: FetchPage, request: dict, max_pages: int) -> Iterator[dict]:
    seen_cursors = set()
    while True:
        seen_cursors.add(request["request_cursor"])
        attempt = request | {
            "fetched_at": time.time_ns() // 1_000_000 * 1000,
            "paused": False,
        }
        try:
            body = fetch_page(request)
        except ConnectionError as error:
            yield attempt | {"error": str(error)}
            return
        n_records, cursor = _parse_page_metadata(
            body, by_offset=request.get("resource") == "engagements"
        )
        has_next_page = cursor is not None and cursor not in seen_cursors
        paused = has_next_page and len(seen_cursors) >= max_pages
        yield attempt | dict(
            body=body, next_cursor=cursor, n_records=n_records, paused=paused
        )
        if paused or not has_next_page:
            return
        request = request | {
            "step_no": request["step_no"] + 1,
            "request_cursor": cursor,
        }


def _parse_page_metadata(
    body: str | None, by_offset: bool
) -> tuple[int | None, str | None]:
    """Parse the record count and next cursor, which a task needs before making its next request."""
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return None, None
    match page:
        case {
            "results": list(),
            "hasMore": True | "true",
            "offset": cursor,
        } if by_offset:
            pass
        case {
            "results": list(),
            "paging": {"next": {"after": cursor}},
        } if not by_offset:
            pass
        case {"results": list()}:
            cursor = None
        case _:
            return None, None
    return len(page["results"]), (
        cursor if isinstance(cursor, str | None) else json.dumps(cursor)
    )
