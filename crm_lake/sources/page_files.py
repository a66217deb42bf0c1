"""Read, write and validate captured pages as JSON Lines files, one page per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, first, lit

from crm_lake.functions.text import batch_id
from crm_lake.operators.associations import records_with_companies
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.loading import judge_pages, with_null_watermark
from crm_lake.operators.pages import deduplicate_pages
from crm_lake.schemas import PAGE_KEY, PAGES
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import ASSOCIATION_PAGES, QUARANTINED_PAGES
from crm_lake.sources.lake import Lake, read_table
from crm_lake.sources.scratch import materialize, staging

_OPTIONS = {"timeZone": "UTC", "lineSep": "\n"}


def write_page_files(pages: DataFrame, path: str) -> None:
    """Write pages to a new directory, storing each body as a raw string."""
    pages.select(*PAGES.names).write.options(**_OPTIONS).json(path)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of page files. Bodies are not parsed, but a malformed line fails the read."""
    return spark.read.schema(PAGES).options(**_OPTIONS, mode="FAILFAST").json(path)


def quarantine_pages(
    lake: Lake, capture: Capture, validation_results: DataFrame
) -> DataFrame:
    """Upsert invalid pages into the quarantine table with their body and verdict, and return them."""
    invalid_pages = validation_results.filter(col("fault").isNotNull()).select(
        *PAGE_KEY, col("fault").alias("verdict")
    )
    with staging(lake.spark) as stage:
        return lake[QUARANTINED_PAGES].upsert(
            deduplicate_pages(capture.chosen(stage(invalid_pages)).pages)
        )


def validate_pages(lake: Lake, capture: Capture) -> DataFrame:
    """Validate each page independently, ignoring watermarks, and quarantine those whose verdict is not 'ok'."""
    agg_exprs = [
        first(name).alias(name) for name in PAGES.names if name not in PAGE_KEY
    ]
    deduplicated_pages = capture.pages.groupBy(*PAGE_KEY).agg(
        *agg_exprs, count("*").alias("n_copies")
    )
    records = with_null_watermark(
        records_with_companies(deduplicated_pages, capture.continuations)
    )
    validation_results = materialize(judge_pages(records, "n_copies"))
    quarantine_pages(lake, capture, validation_results)
    return validation_results.select(
        *PAGE_KEY,
        "n_copies",
        "extracted_at",
        *alias_columns(batch_id=batch_id(), n_records=col("n_listed")),
        "next_cursor",
        coalesce("fault", lit("ok")).alias("verdict"),
    )


def validate_page_files(
    spark: SparkSession, data_dir: str, files_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the pages in `files_dir` and return each page's batch ID, next cursor and verdict.

    Continuation pages for deal-company associations are read from `data_dir`.
    """
    continuations = read_table(spark, data_dir, ASSOCIATION_PAGES)
    capture = Capture(read_page_files(spark, files_dir), continuations)
    return validate_pages(Lake(spark, lake_dir), capture)
