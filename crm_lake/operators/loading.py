"""Page loading steps: filter by watermark, validate pages and build history rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from crm_lake.operators.associations import records_with_companies
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.pages import (
    is_valid_record,
    with_load_metadata,
    with_stored_json,
)
from crm_lake.schemas import HISTORY, PAGE_KEY

_PAGE_COLUMNS = [*PAGE_KEY, "request_cursor", "extracted_at", "next_cursor", "n_listed"]
_RECORD_COLUMNS = ["pos", "id", "source_time", "bad_time", "list_outcome"]
_CONTENT_COLUMNS = ["properties", "payload", "company_ids", "archived"]


def normalize(pages: DataFrame, continuations: DataFrame) -> DataFrame:
    """Convert valid records from readable pages to history rows, prefixed with `page_no` and `pos`."""
    records = records_with_companies(pages, continuations).filter(is_valid_record())
    return with_load_metadata(with_stored_json(records)).select(
        "page_no", "pos", *HISTORY.names
    )


def passes_watermark() -> Column:
    """Check whether a listed record passes the `watermark_at` filter.

    The bound is inclusive, since a record can change again within the watermark's millisecond.
    Records with no source time, and all records of a feed with no watermark, always pass.
    """
    is_recent = coalesce(col("source_time") >= col("watermark_at"), lit(True))
    return col("pos").isNotNull() & is_recent


def with_null_watermark(df: DataFrame) -> DataFrame:
    """Set `watermark_at` to null, which disables watermark filtering."""
    return df.withColumn("watermark_at", lit(None).cast("timestamp"))


def parse_for_load(pages: DataFrame, continuations: DataFrame) -> DataFrame:
    """Parse pages into the columns needed for a load. `pages` must include `watermark_at`.

    Returns one row per listed record, or a single row for a page without records. JSON is serialized
    only for records that pass the watermark, so an incremental load is cheap to stage.
    """
    records = with_stored_json(
        records_with_companies(pages, continuations), only=passes_watermark()
    )
    return records.select(
        *_PAGE_COLUMNS, "watermark_at", *_RECORD_COLUMNS, *_CONTENT_COLUMNS
    )


def judge_pages(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Validate `parse_for_load` output, returning one row per page with its `fault` (null if valid).

    Also returns `n_records` passing the watermark, the latest source time as `max_updated_at`, the
    latest among records with no id as `last_without_id`, and any page-level `extra_columns`.
    """
    is_missing_id = col("id").isNull()
    fault = (
        when(col("n_listed").isNull(), "unreadable")
        .when(col("next_cursor") == col("request_cursor"), "own_cursor")
        .when(bool_or(col("list_outcome") != "complete"), "associations")
        .when(bool_or("bad_time"), "bad_time")
        .when(bool_or(passes_watermark() & is_missing_id), "no_id")
    )
    return parsed_df.groupBy(*_PAGE_COLUMNS, *extra_columns).agg(
        *alias_columns(
            fault=fault,
            n_records=count_if(passes_watermark()),
            max_updated_at=F.max("source_time"),
            last_without_id=F.max(when(is_missing_id, col("source_time"))),
        )
    )


def kept_rows(parsed_df: DataFrame, rejected_pages: DataFrame) -> DataFrame:
    """Build history rows, prefixed with `page_no` and `pos`, from records that pass the watermark.

    Records on `rejected_pages` are excluded. Few pages are rejected, so the anti join usually
    broadcasts them and avoids shuffling the records.
    """
    accepted_df = parsed_df.filter(passes_watermark()).join(
        rejected_pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"
    )
    return with_load_metadata(accepted_df).select("page_no", "pos", *HISTORY.names)
