"""Readers for job input tables, and the `Lake` that jobs write to."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crm_lake.session import configure_session
from crm_lake.sources import catalog
from crm_lake.sources.files import Folder
from crm_lake.sources.scratch import new_scratch_path
from crm_lake.sources.table import TableSpec, Table, create_empty_df

log = logging.getLogger(__name__)


def get_plain_table_path(data_dir: str, layout: TableSpec) -> str:
    """Return the path of the table's plain Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{layout.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, layout: TableSpec) -> bool:
    """Return whether the table exists in `data_dir`, as a lake table or as plain Parquet."""
    return (
        Table(spark, data_dir, layout).exists()
        or Folder(spark, get_plain_table_path(data_dir, layout)).exists()
    )


def read_table(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Read a table with its declared schema from a lake or a directory of plain Parquet tables.

    If the table is missing, return an empty DataFrame, or raise FileNotFoundError if no core table exists either.
    """
    table = Table(configure_session(spark), data_dir, layout)
    plain_path = get_plain_table_path(data_dir, layout)
    if table.exists():
        return table.read()
    if Folder(spark, plain_path).exists():
        return spark.read.schema(layout.schema).parquet(plain_path)
    if any(
        has_table(spark, data_dir, core_table) for core_table in catalog.CORE_TABLES
    ):
        return create_empty_df(spark, layout.schema)
    raise FileNotFoundError(f"No tables under {data_dir}")


def read_tables(
    spark: SparkSession, data_dir: str, *layouts: TableSpec
) -> list[DataFrame]:
    """Read several tables with `read_table` and return them in the given order."""
    return [read_table(spark, data_dir, layout) for layout in layouts]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record history, which has one row for each load of each record."""
    return read_table(spark, data_dir, catalog.RECORD_HISTORY)


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all captured list endpoint pages."""
    return read_table(spark, data_dir, catalog.API_PAGES)


class Lake:
    """The writable tables, with records under `root` and sync state under `state_dir` (default: `root`).

    If `root` is omitted, a new path in the cluster's shared scratch directory is used, which suits trial runs.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, state_dir: str | None = None
    ):
        self.spark = configure_session(spark)
        self.root = root or new_scratch_path(spark, "lake")
        self.state_dir = state_dir or self.root
        self.history = self[catalog.RECORD_HISTORY]
        self.runs = self[catalog.SCAN_RUNS]
        self.commits = self[catalog.PAGE_COMMITS]
        self.watermarks = self[catalog.SYNC_WATERMARKS]

    def __getitem__(self, layout: TableSpec) -> Table:
        return Table(
            self.spark,
            self.state_dir if layout in catalog.STATE_TABLES else self.root,
            layout,
        )

    def tables(self) -> list[Table]:
        """Return the tables that exist in the lake."""
        return [
            table for layout in catalog.ALL_TABLES if (table := self[layout]).exists()
        ]

    def adopt(self, data_dir: str, *layouts: TableSpec) -> "Lake":
        """Bootstrap each table from the matching table in `data_dir`, at most once.

        Plain Parquet is referenced in place and never modified, so a large history needs no copy.
        A table from another lake is copied. Earlier writes to this lake take precedence.
        """
        for layout in layouts:
            target = self[layout]
            source = Table(self.spark, data_dir, layout)
            is_lake_table = source.exists()
            source_dir = Folder(
                self.spark,
                (
                    source.path
                    if is_lake_table
                    else get_plain_table_path(data_dir, layout)
                ),
            )
            source_path = source_dir.absolute_path()
            existing_source_path = target.source()
            if not source_dir.exists() or source_path in (
                existing_source_path,
                Folder(self.spark, target.path).absolute_path(),
            ):
                continue
            if existing_source_path:
                log.warning(
                    "%s was started from %s, so %s is not read",
                    target.path,
                    existing_source_path,
                    source_path,
                )
            elif is_lake_table:
                target.adopt_copy(source_path, source.read())
            else:
                target.adopt(source_path)
        return self
