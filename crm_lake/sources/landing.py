"""Landing zone Parquet: the partitioned layout that other tools read, and the all-text layout they write."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    raise_error,
    to_json,
)
from pyspark.sql.types import StructField

from crm_lake.functions.text import batch_id, tenant_folder
from crm_lake.functions.times import iso_text, parse_timestamp, utc_month
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.loading import normalize
from crm_lake.operators.skew import estimate_skew
from crm_lake.schemas import (
    FEED_KEY,
    FLAG,
    HISTORY,
    MAX_PAGE_SIZE,
    TEXT,
    TEXTS,
    columns,
)
from crm_lake.session import default_settings
from crm_lake.sources.capture import Capture
from crm_lake.sources.catalog import LANDING, LANDING_FOLDERS, LOADED_HISTORY
from crm_lake.sources.files import Folder
from crm_lake.sources.lake import Lake
from crm_lake.sources.scratch import materialize

# The all-text layout stores timestamps as ISO 8601 strings and the company IDs as a JSON string.
ALL_TEXT_SCHEMA = columns(
    *(
        StructField(field.name, FLAG if field.dataType == FLAG else TEXT)
        for field in HISTORY
    )
)
# The landing table, pruned to its ID and partition columns.
_LANDED_IDS = replace(
    LANDING,
    schema=columns(
        *(LANDING.schema[name] for name in ("batch_id", "id", *LANDING_FOLDERS))
    ),
)
# The landing table, for writing rows that are already clustered by the partition columns.
_UNCLUSTERED_LANDING = replace(LANDING, cluster=())
# Let pages partitioned by feed be joined on the page key. Spark would otherwise shuffle them again.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def with_landing_partitions(df: DataFrame) -> DataFrame:
    """Add the partition columns. They derive from the page, so a later replay lands in the same partition."""
    month = utc_month("extracted_at")
    return df.withColumns(
        {
            "year": month.substr(1, 4),
            "month": month.substr(6, 2),
            "tenant": tenant_folder(),
        }
    )


def repartition_for_landing(capture: Capture) -> DataFrame:
    """Return all valid records with partition columns, colocating each landing partition unless it is too large.

    A landing partition belongs to one feed, so the shuffle that deduplicates pages is keyed by feed and the parsed
    records need no second shuffle. Only skewed feeds, too large for one task, are parsed by page and then rebalanced.
    """

    def parse_records(pages: DataFrame, continuations: DataFrame) -> DataFrame:
        return with_landing_partitions(normalize(pages, continuations.drop("resource")))

    pages = capture.pages
    continuations = capture.continuations.withColumn("resource", lit("deals"))
    feed_keys = pages.select(*FEED_KEY).union(continuations.select(*FEED_KEY))
    is_skewed, n_partitions = estimate_skew(feed_keys, FEED_KEY, weight=MAX_PAGE_SIZE)
    if is_skewed is None:
        return parse_records(pages.repartition(n_partitions, *FEED_KEY), continuations)
    non_skewed_df = parse_records(
        pages.filter(~is_skewed).repartition(n_partitions, *FEED_KEY),
        continuations.filter(~is_skewed),
    )
    skewed_df = parse_records(pages.filter(is_skewed), continuations.filter(is_skewed))
    return non_skewed_df.union(skewed_df.hint("rebalance", *LANDING.cluster))


def land_batches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all valid records to the landing table, partitioned by resource, extraction month and hashed tenant.

    Skip batches that were already written. Return one summary row per batch in the table.
    """
    capture = Capture.read(spark, data_dir)
    lake = Lake(spark, lake_dir)
    landing = lake[_UNCLUSTERED_LANDING]
    landed_ids = lake[_LANDED_IDS]
    if landing.exists():
        existing_batches = landed_ids.read().select("batch_id").distinct()
        page_keys = capture.page_keys().withColumn("batch_id", batch_id())
        # Materialize the new keys: several steps use them, and each would otherwise rescan the landing files.
        capture = capture.chosen(
            materialize(page_keys.join(existing_batches, "batch_id", "left_anti"))
        )
    with default_settings(spark, _COPARTITION_SETTINGS):
        landing.append(repartition_for_landing(capture))
    batches = landed_ids.read().groupBy("batch_id", *LANDING_FOLDERS)
    return batches.agg(
        *alias_columns(n_rows=count("*"), min_id=F.min("id"), max_id=F.max("id"))
    )


def write_all_text(history: DataFrame, path: str) -> None:
    """Export history rows, including any extra columns, to a new directory in the all-text layout."""
    serialized_df = transform_columns(
        transform_columns(history, iso_text, "updated_at", "extracted_at"),
        to_json,
        "company_ids",
    )
    serialized_df.write.partitionBy("resource").parquet(path)


def read_all_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all-text files as typed history rows, keeping the two raw timestamp strings as extra columns.

    Other columns are ignored. An unparseable timestamp or company ID list fails the read.
    """
    raw_df = (
        spark.read.schema(ALL_TEXT_SCHEMA).parquet(path)
        if Folder(spark, path).exists()
        else None
    )
    if raw_df is None or not raw_df.inputFiles():
        raise FileNotFoundError(f"No landed files under {path}")
    parsed_cols = {
        "updated_at": parse_timestamp(col("updated_at")),
        "extracted_at": parse_timestamp(col("extracted_at")),
        "company_ids": from_json("company_ids", TEXTS),
    }
    validated_cols = {
        name: coalesce(
            value, raise_error(concat(lit(f"Bad {name} in batch "), "batch_id"))
        )
        for name, value in parsed_cols.items()
    }
    raw_timestamp_cols = {
        "updated_text": col("updated_at"),
        "extracted_text": col("extracted_at"),
    }
    return (
        raw_df.withColumns(raw_timestamp_cols)
        .withColumns(validated_cols)
        .select(*LOADED_HISTORY.schema.names)
    )


def load_landed_files(
    spark: SparkSession, landed_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load a directory of all-text files into one typed table, and return the table.

    The load is idempotent: each batch replaces any existing rows with the same batch ID.
    """
    table = Lake(spark, lake_dir)[LOADED_HISTORY]
    table.replace(read_all_text(spark, landed_dir))
    return table.read()
