"""Record-level processing of captured pages: normalization, quarantine, timestamps and company associations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from crm_lake.functions.json_values import unshielded
from crm_lake.functions.times import iso_text
from crm_lake.operators.associations import records_with_companies
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.loading import normalize
from crm_lake.operators.pages import is_valid_record, listed_records
from crm_lake.operators.records import filter_resources
from crm_lake.schemas import PAGE_KEY, RUN_KEY
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import QUARANTINED_RECORDS
from crm_lake.sources.lake import Lake, read_api_pages


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all record formats to the history schema, skipping invalid records rather than whole pages.

    Watermarks and chain rules are ignored, and nothing is written. Use `rejected_records` to list the
    skipped records.
    """
    capture = Capture.read(spark, data_dir)
    return normalize(capture.pages, capture.continuations)


def find_rejects(pages: DataFrame) -> DataFrame:
    """Return the listed elements that fail record validation, with the reason: 'bad_time' or 'no_id'."""
    has_invalid_time = col("bad_time")
    invalid_records = listed_records(pages).filter(~is_valid_record())
    return invalid_records.select(
        *PAGE_KEY,
        "pos",
        "id",
        *alias_columns(
            reason=when(has_invalid_time, "bad_time").otherwise("no_id"),
            time_text=when(has_invalid_time, unshielded(col("stated_time.text"))),
            record_json=unshielded(to_json("record")),
        ),
    )


def rejected_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records with their page, position and rejection reason.

    The reason is 'bad_time', with the offending text, or 'no_id'. Rows are upserted into the lake's
    `quarantined_records` table with the record's JSON so that they can be fixed at the source.
    """
    return Lake(spark, lake_dir)[QUARANTINED_RECORDS].upsert(
        find_rejects(read_api_pages(spark, data_dir))
    )


def resolve_source_timestamps(pages: DataFrame) -> DataFrame:
    """Return the source timestamp field and its parsed value for every listed element."""
    return listed_records(pages).select(
        *PAGE_KEY,
        "pos",
        *alias_columns(
            time_field=coalesce("stated_time.field", lit("none")),
            source_time=col("source_time"),
            is_bad=col("bad_time"),
            iso_text=iso_text("source_time"),
        ),
    )


def record_source_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's modification timestamp and normalize it to UTC with millisecond precision.

    `time_field` names the field that was used, or is 'none' for an undated record. Use this to debug why a
    watermark kept or dropped a record.
    """
    return resolve_source_timestamps(read_api_pages(spark, data_dir))


def build_company_lists(capture: Capture) -> DataFrame:
    """Return each valid deal's merged company ids, embedded id and continuation page counts, and completeness."""
    deals = records_with_companies(
        filter_resources(capture.pages, "deals"), capture.continuations
    )
    return deals.filter(is_valid_record()).select(
        *RUN_KEY,
        "page_no",
        "pos",
        col("id").alias("deal_id"),
        "company_ids",
        "n_embedded",
        col("n_continuations").alias("n_pages"),
        col("list_outcome").alias("outcome"),
    )


def merge_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ids from continuation pages to each deal's company list, and flag cyclic or truncated lists.

    Id order and duplicates are preserved. `outcome` is 'complete', or the reason a load would reject the
    deal's page: 'unreadable', 'loop' or 'unfinished'.
    """
    return build_company_lists(Capture.read(spark, data_dir))
