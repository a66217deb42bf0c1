"""Streaming page ingestion. Pages can arrive out of order, so each is validated independently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crm_lake.functions.numbers import or_zero
from crm_lake.functions.text import batch_id
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.loading import judge_pages
from crm_lake.plans.ingest.loader import (
    commit_pages,
    parse_pages,
    store_records,
    find_uncommitted_batches,
)
from crm_lake.schemas import FEED_KEY, PAGE_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import API_PAGES, ASSOCIATION_PAGES, SYNC_WATERMARKS
from crm_lake.sources.lake import Lake, read_tables
from crm_lake.sources.page_files import quarantine_pages
from crm_lake.sources.scratch import staging
from crm_lake.streaming.runner import run_stream

Hook = Callable[[], None]


def load_pages(
    lake: Lake,
    capture: Capture,
    watermarks: DataFrame,
    uncommitted_batches: DataFrame,
    before_commit: Hook | None = None,
) -> None:
    """Store and then commit valid pages that are not yet in the journal, and quarantine invalid ones.

    The journal retains every committed page, so duplicates are skipped however late they arrive. Pages in
    `uncommitted_batches` were stored but never committed; reloading one replaces its earlier rows.
    """
    new_page_keys = capture.page_keys().join(lake.commits.read(), PAGE_KEY, "left_anti")
    with staging(lake.spark) as stage:
        parsed_pages = parse_pages(
            capture, new_page_keys.join(watermarks, FEED_KEY, "left"), stage
        )
        validation_df = stage(judge_pages(parsed_pages))
        valid_pages = validation_df.filter(col("fault").isNull())
        store_records(
            lake,
            parsed_pages,
            valid_pages,
            quarantine_pages(lake, capture, validation_df),
            uncommitted_batches,
        )
        if before_commit:
            before_commit()
        commit_pages(lake, valid_pages)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    pages_dir: str | None = None,
    before_commit: Hook | None = None,
) -> DataFrame:
    """Validate, filter, normalize and store pages as they arrive, and return the history table.

    Pages are read from `pages_dir`, which defaults to `data_dir`. Continuations and watermarks are read once.
    `before_commit` runs between the write and the commit; if it raises, the job stops without committing.
    """
    lake = Lake(spark, lake_dir)
    continuations, watermarks = read_tables(
        spark, data_dir, ASSOCIATION_PAGES, SYNC_WATERMARKS
    )
    uncommitted_batches = find_uncommitted_batches(lake)
    with staging(spark) as stage:
        # A failed micro-batch stops the stream, so uncommitted batches only need to be detected at startup.
        if lake.history.exists():
            uncommitted_batches = stage(uncommitted_batches)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            load_pages(
                lake,
                Capture(batch_df, continuations),
                watermarks,
                uncommitted_batches,
                before_commit,
            )

        input_dir = pages_dir or data_dir
        run_stream(
            lake,
            "ingest",
            input_dir,
            [API_PAGES],
            [],
            lambda pages: pages.writeStream.foreachBatch(process_batch),
            every,
        )
    return lake.history.read()


def reconcile_commits_with_history(lake: Lake) -> DataFrame:
    """Return the commit count, reported record count and stored row count for each committed page."""
    pages = lake.commits.read().groupBy(*PAGE_KEY, batch_id().alias("batch_id"))
    pages = pages.agg(
        *alias_columns(
            n_commits=count("*"),
            n_records=F.sum("n_records"),
            next_cursor=F.max("next_cursor"),
        )
    )
    stored_counts = (
        lake.history.read().groupBy("batch_id").agg(count("*").alias("stored_rows"))
    )
    audit_df = transform_columns(
        pages.join(stored_counts, "batch_id", "left"), or_zero, "stored_rows"
    )
    return audit_df.select(
        *PAGE_KEY, "batch_id", "n_commits", "n_records", "stored_rows", "next_cursor"
    )
