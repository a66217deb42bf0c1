"""Audit captured pages against their cursors, the watermarks and the history table.

When only page metadata is needed, response bodies are parsed map-side and never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from crm_lake.operators.chains import with_first_request
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.loading import passes_watermark
from crm_lake.operators.pages import (
    deduplicate_pages,
    is_valid_record,
    page_records,
    parse_page_metadata,
    parse_pages,
    record_id,
)
from crm_lake.operators.records import live_rows
from crm_lake.operators.skew import first_row_per_group, skew_safe_join
from crm_lake.schemas import CHAIN_KEY, FEED_KEY, PAGE_KEY, RECORD_KEY
from crm_lake.sources.catalog import API_PAGES, RECORD_HISTORY, SYNC_WATERMARKS
from crm_lake.sources.lake import read_api_pages, read_tables
from crm_lake.sources.scratch import materialize


def find_cursor_errors(pages: DataFrame) -> DataFrame:
    """Return one row per page and cursor error.

    Adjacent pages are found by joining on the page number, which distributes a long chain across all tasks.
    """
    pages = materialize(parse_page_metadata(pages).drop("extracted_at").distinct())
    page_no = col("page_no")
    request_cursor = col("request_cursor")
    next_cursor = col("next_cursor")
    prev_pages = pages.select(
        *CHAIN_KEY,
        *alias_columns(page_no=page_no + 1, before=struct("n_listed", "next_cursor"))
    )
    next_pages = pages.select(
        *CHAIN_KEY, *alias_columns(page_no=page_no - 1, after=lit(True))
    )
    joined = with_first_request(pages, CHAIN_KEY, "page_no")
    joined = joined.join(prev_pages, PAGE_KEY, "left").join(
        next_pages, PAGE_KEY, "left"
    )

    expected_cursor = col("before.next_cursor")
    error_conditions = {
        "own_cursor": next_cursor == request_cursor,
        "cycle": col("first_request") < page_no,
        "gap": (page_no > 0) & col("before").isNull(),
        "after_end": col("before.n_listed").isNotNull() & expected_cursor.isNull(),
        "mismatch": expected_cursor.isNotNull()
        & ~request_cursor.eqNullSafe(expected_cursor),
        "dangling": next_cursor.isNotNull() & col("after").isNull(),
    }
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return joined.select(
        *PAGE_KEY, explode(errors).alias("problem"), request_cursor, next_cursor
    )


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List captured pages with pagination cycles, gaps, mismatches or dangling cursors.

    Return one row per page and `problem`. The next cursor may point to the same page ('own_cursor'), an
    earlier page ('cycle') or no page ('dangling'). The previous page may be missing ('gap'), have ended
    the chain ('after_end') or have returned a different cursor than the one requested ('mismatch').
    """
    return find_cursor_errors(read_api_pages(spark, data_dir))


def preview_load(pages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count each chain's listed records by how their timestamps compare to the stored watermark.

    Watermarks are joined to page keys, so neither response bodies nor records are shuffled by feed.
    """
    page_watermarks = (
        pages.select(*PAGE_KEY).distinct().join(watermarks, FEED_KEY, "left")
    )
    records = page_records(
        parse_pages(deduplicate_pages(pages).join(page_watermarks, PAGE_KEY, "left"))
    )
    source_time = when(is_valid_record(), col("source_time"))
    watermark = col("watermark_at")
    return records.groupBy(*CHAIN_KEY, watermark).agg(
        *alias_columns(
            n_rejected=count_if(col("pos").isNotNull() & ~is_valid_record()),
            n_undated=count_if(is_valid_record() & source_time.isNull()),
            n_stale=count_if(source_time < watermark),
            n_equal=count_if(source_time == watermark),
            n_newer=count_if(
                coalesce(source_time > watermark, source_time.isNotNull())
            ),
            n_kept=count_if(is_valid_record() & passes_watermark()),
            high_water_at=greatest(watermark, F.max(source_time)),
        )
    )


def incremental_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each watermark would keep or drop in an incremental load, without writing anything.

    For each chain, valid records are counted as undated, or as before, at or after the watermark. Use this
    before changing a watermark manually.
    """
    return preview_load(*read_tables(spark, data_dir, API_PAGES, SYNC_WATERMARKS))


def find_changes_behind_watermarks(
    pages: DataFrame, watermarks: DataFrame, history: DataFrame
) -> DataFrame:
    """Find listed records whose latest version is older than the watermark but newer than any stored version."""
    source_time = col("source_time")
    listed = (
        page_records(parse_pages(pages)).filter(is_valid_record()).groupBy(*RECORD_KEY)
    )
    listed = listed.agg(
        *alias_columns(
            source_time=F.max(source_time),
            always_dated=bool_and(source_time.isNotNull()),
        )
    )
    stored = history.groupBy(*RECORD_KEY).agg(F.max("updated_at").alias("stored_at"))
    return (
        listed.filter("always_dated")
        .join(stored, RECORD_KEY, "left")
        .filter(col("stored_at").isNull() | (col("stored_at") < source_time))
        .join(watermarks, FEED_KEY)
        .filter(source_time < col("watermark_at"))
        .select(*RECORD_KEY, "source_time", "stored_at", "watermark_at")
    )


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes that were never stored and that the watermark would filter out.

    Incremental loads will never pick these up, so rewind the watermark with `rewind_watermarks`
    or reload the pages with `replace_batches`.
    """
    return find_changes_behind_watermarks(
        *read_tables(spark, data_dir, API_PAGES, SYNC_WATERMARKS, RECORD_HISTORY)
    )


def _get_latest_complete_listings(pages: DataFrame) -> DataFrame:
    """Return each feed's latest run where all pages are present and readable, and only the last has no next cursor."""
    page_no = col("page_no")
    first_terminal_page = F.min(when(col("next_cursor").isNull(), page_no))
    is_complete = (count("n_listed") == F.max(page_no) + 1) & (
        first_terminal_page == F.max(page_no)
    )
    chains = pages.groupBy(*CHAIN_KEY)
    chains = chains.agg(
        *alias_columns(
            is_complete=is_complete, listed_at=min_by("extracted_at", page_no)
        )
    )
    return first_row_per_group(
        chains.filter("is_complete"), FEED_KEY, [desc("listed_at"), desc("scan_id")]
    )


def get_unlisted_records(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Return live records that were extracted before their feed's latest complete listing but are missing from it."""
    pages_with_ids = parse_pages(pages).withColumn(
        "ids", transform("records", record_id)
    )
    pages = materialize(
        deduplicate_pages(pages_with_ids.drop("records", "request_cursor"))
    )
    live = live_rows(history).select(*RECORD_KEY, "updated_at", "extracted_at")
    return (
        skew_safe_join(live, _get_latest_complete_listings(pages), FEED_KEY, "inner")
        .filter("extracted_at < listed_at")
        .join(
            pages.select(*CHAIN_KEY, explode("ids").alias("id")).distinct(),
            [*CHAIN_KEY, "id"],
            "left_anti",
        )
        .select(*RECORD_KEY, "scan_id", "listed_at", "updated_at")
    )


def missing_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely hard deletes: live records missing from the provider's latest complete listing.

    The provider does not report deletions, so loads never detect them. Only complete, readable
    listings are used, and records extracted after the listing began are excluded.
    """
    return get_unlisted_records(
        *read_tables(spark, data_dir, API_PAGES, RECORD_HISTORY)
    )
