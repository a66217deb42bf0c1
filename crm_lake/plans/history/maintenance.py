"""Table maintenance: merging, compaction, retention and erasure.

Each job reads `data_dir` and writes to the lake at `lake_dir`. The two may be the same lake, in
which case readers see the old table until the new one is fully written. Jobs that rewrite a table
read the target lake's own rows, so data loaded into it in the meantime is not lost.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex, unix_micros, when

from crm_lake.functions.times import timestamp_literal
from crm_lake.operators.columns import alias_columns, count_by_key
from crm_lake.operators.ordered import OrderedGroups, lead, row_number, lag, running_max
from crm_lake.operators.records import current_rows
from crm_lake.plans.defaults import EXAMPLE_TENANT, LAST_SNAPSHOT, RETENTION_CUTOFF
from crm_lake.schemas import (
    CURRENT_COLUMNS,
    FEED_KEY,
    HISTORY,
    RECORD_KEY,
    VERSION_ORDER,
)
from crm_lake.sources.catalog import (
    ALL_TABLES,
    COMPACTED_HISTORY,
    CORE_TABLES,
    CURRENT_RECORDS,
    EXPIRED_HISTORY,
    RECORD_HISTORY,
)
from crm_lake.sources.files import Folder
from crm_lake.sources.lake import Lake, read_history, read_table
from crm_lake.sources.scratch import materialize
from crm_lake.sources.table import TableSpec, Table


def _read_with_source_rows(lake: Lake, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the lake's table, first importing the rows in `data_dir` as its base unless already imported."""
    table = lake.adopt(data_dir, spec)[spec]
    return table.read() if table.exists() else read_table(lake.spark, data_dir, spec)


def upsert_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    """Upsert each record's latest row if it is new or supersedes the stored one. Returns the rows written."""
    updates = current_rows(rows)
    if table.exists():
        version = struct(*VERSION_ORDER)
        joined = updates.join(
            table.read().select(*RECORD_KEY, version.alias("stored")),
            RECORD_KEY,
            "left",
        )
        updates = joined.filter(col("stored").isNull() | (version > col("stored")))
    return table.upsert(updates)


def merge_current_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime | str = LAST_SNAPSHOT,
) -> DataFrame:
    """Merge the rows extracted since `cutoff` into the stored table of current records.

    If the table does not exist, it is initialized from the earlier rows. Only new records and newer
    versions are written. Returns the table with each record's merge outcome.
    """
    history = read_history(spark, data_dir)
    table = Lake(spark, lake_dir)[CURRENT_RECORDS]
    is_new = col("extracted_at") >= timestamp_literal(cutoff)
    if not table.exists():
        upsert_latest_records(table, history.filter(~is_new))
    existing = table.read()
    incoming = history.filter(is_new)
    counts = count_by_key(
        RECORD_KEY,
        before=existing,
        arrived=incoming,
        won=upsert_latest_records(table, incoming),
    )
    outcome = (
        when(col("before") == 0, "inserted")
        .when(col("won") > 0, "updated")
        .when(col("arrived") > 0, "ignored")
        .otherwise("untouched")
    )
    return (
        table.read()
        .join(counts, RECORD_KEY)
        .select(*CURRENT_COLUMNS, outcome.alias("outcome"))
    )


def _with_payload_boundaries(rows: DataFrame) -> DataFrame:
    boundary_flags = {
        "starts_stretch": ~col("payload").eqNullSafe(col("before.payload")),
        "ends_stretch": ~col("payload").eqNullSafe(col("after.payload")),
    }
    return rows.withColumns(boundary_flags).drop("before", "after")


def collapse_consecutive_duplicates(history: DataFrame) -> DataFrame:
    """Deduplicate each record's consecutive rows with the same payload, keeping the last (gaps and islands)."""
    # Putting the island's start position first in the struct resets the running maximum for each island.
    earliest = struct(
        "start", (-unix_micros("extracted_at")).alias("age"), "extracted_at"
    )
    island_ends = (
        OrderedGroups.of(history, RECORD_KEY, VERSION_ORDER)
        .in_key_ranges()
        .with_columns(place=row_number(), before=lag("payload"), after=lead("payload"))
        .transform(_with_payload_boundaries)
        .with_columns(start=running_max(when(col("starts_stretch"), col("place"))))
        .with_columns(earliest=running_max(earliest))
        .rows()
        .filter("ends_stretch")
    )
    n_loads = col("place") - col("start") + 1
    return island_ends.select(
        *HISTORY.names,
        *alias_columns(
            n_loads=n_loads, first_extracted_at=col("earliest.extracted_at")
        ),
    )


def compact_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the history as large sorted files, deduplicating reloads of unchanged records.

    The last row of each group of consecutive duplicates is kept, with `n_loads` and `first_extracted_at`.
    Every record keeps its current row. The result is written to the lake's `compacted_history`.
    """
    return Lake(spark, lake_dir)[COMPACTED_HISTORY].rewrite(
        collapse_consecutive_duplicates(read_history(spark, data_dir))
    )


def split_by_retention(
    history: DataFrame, cutoff: datetime | str
) -> tuple[DataFrame, DataFrame]:
    """Return (retained, expired) rows. Rows extracted before `cutoff` expire, except each record's current row."""
    is_before_cutoff = col("extracted_at") < timestamp_literal(cutoff)
    row_key = list(EXPIRED_HISTORY.key)
    # Join on a digest instead of the full payload to keep the protected rows narrow.
    digest = unhex(sha2("payload", 256))
    protected_keys = materialize(
        current_rows(history)
        .filter(is_before_cutoff)
        .withColumn("digest", digest)
        .select(*row_key)
    )
    candidates = history.filter(is_before_cutoff).withColumn("digest", digest)
    retained = history.filter(~is_before_cutoff).unionByName(
        candidates.join(protected_keys, row_key, "left_semi").drop("digest")
    )
    return retained, candidates.join(protected_keys, row_key, "left_anti")


def expire_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime | str = RETENTION_CUTOFF,
) -> DataFrame:
    """Move superseded rows extracted before `cutoff` to an archive, and count retained and expired rows.

    The archive is written first, so a failure between the two writes does not lose data.
    """
    lake = Lake(spark, lake_dir)
    retained, expired = split_by_retention(
        _read_with_source_rows(lake, data_dir, RECORD_HISTORY), cutoff
    )
    expired = lake[EXPIRED_HISTORY].replace(expired)
    retained = lake.history.rewrite(retained)
    oldest_retained = retained.groupBy(*FEED_KEY).agg(
        F.min("extracted_at").alias("oldest_kept_at")
    )
    return count_by_key(FEED_KEY, kept_rows=retained, expired_rows=expired).join(
        oldest_retained, FEED_KEY, "left"
    )


def _purge_table(lake: Lake, data_dir: str, spec: TableSpec, tenant: str) -> DataFrame:
    target = lake[spec]
    source = Table(lake.spark, data_dir, spec)
    is_tenant = col("tenant_id").eqNullSafe(lit(tenant))
    if source.exists() and not target.exists():
        # Filter during the copy so the tenant's rows are never written to the new lake.
        before = source.read()
        after = target.adopt_copy(
            Folder(lake.spark, source.path).absolute_path(), before.filter(~is_tenant)
        )
    else:
        before = _read_with_source_rows(lake, data_dir, spec)
        after = target.rewrite(before.filter(~is_tenant))
    counts = count_by_key(
        [], rows_before=before, rows_after=after, left_over=after.filter(is_tenant)
    )
    return counts.withColumn("table_name", lit(spec.name))


def purge_tenant(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, tenant: str
) -> DataFrame:
    """Rewrite the tables without the tenant's rows, verify that none remain, and report row counts.

    Covers the core tables and every other table in either lake with a `tenant_id` column. No files are
    deleted: to complete the erasure, the owner must delete the input tables, the folders listed by
    `compact_lake`, and any data persisted by streams before the purge. Streams restart from scratch.
    """
    lake = Lake(spark, lake_dir)
    existing_names = {
        table.layout.name
        for scanned_lake in (lake, Lake(spark, data_dir))
        for table in scanned_lake.tables()
    }
    table_counts = [
        _purge_table(lake, data_dir, spec, tenant)
        for spec in ALL_TABLES
        if spec in CORE_TABLES
        or (spec.name in existing_names and "tenant_id" in spec.schema.names)
    ]
    report = materialize(reduce(DataFrame.union, table_counts))
    if not report.filter("left_over > 0").isEmpty():
        raise RuntimeError(f"Rows of the purged tenant remain under {lake.root}")
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    return report.select("table_name", "rows_before", rows_removed, "rows_after")


def purge_example_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `purge_tenant` for the example tenant. Always writes to a new scratch lake."""
    return purge_tenant(spark, data_dir, tenant=EXAMPLE_TENANT)


def start_lake(spark: SparkSession, data_dir: str, lake_dir: str) -> DataFrame:
    """Initialize a lake from the core tables in `data_dir` and list the lake's tables."""
    tables = Lake(spark, lake_dir).adopt(data_dir, *CORE_TABLES).tables()
    return spark.createDataFrame(
        [(table.layout.name, table.path) for table in tables],
        "name string, path string",
    )


def compact_lake(
    spark: SparkSession, lake_dir: str, max_revisions: int = 1, whole: bool = False
) -> DataFrame:
    """Compact each table's recent revisions into one if they exceed `max_revisions`, and list obsolete folders.

    By default, only data written since the table's oldest revision is rewritten. With `whole`, that revision
    is rewritten too, which drops its superseded rows and makes streams over the table restart from scratch.
    The owner may delete the obsolete folders once no job or stream is still reading them.
    """
    tables = Lake(spark, lake_dir).tables()
    for table in tables:
        (table.compact if whole else table.compact_recent)(max_revisions)
    folders = [
        (table.layout.name, folder)
        for table in tables
        for folder in table.obsolete_folders()
    ]
    return spark.createDataFrame(folders, "name string, obsolete_folder string")
