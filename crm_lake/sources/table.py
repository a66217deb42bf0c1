"""Atomic, retry-safe writes to plain Parquet that never modify or delete a file.

Parquet has no MERGE, and overwriting in place loses data if a job fails midway. Each write is
therefore one Spark job that writes a new numbered directory (a revision), which is committed only
once its marker is in the log. Readers never see a partial write, and an interrupted job can be rerun.

    <table>/rows/revision=7/         data files
    <table>/retired/revision=7/      tombstones: keys whose earlier rows are superseded
    <table>/log/0000000007.replace   commit marker

A read is one scan, plus one anti-join if rows were replaced. Concurrent writers are not supported.
Write cost is proportional to the rows written; compaction runs only on request.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crm_lake.schemas import LONG, columns
from crm_lake.sources.files import Folder
from crm_lake.sources.nested import read_nested, write_nested

_STARTED = "started"
# Imported data: external Parquet files referenced in place, or a copy of another lake's table.
_ORIGIN, _COPY = "origin", "copy"
_APPEND = "append"
_UPSERT = "upsert"
_REPLACE = "replace"
# A rewrite supersedes all earlier revisions; a fold (minor compaction) all but the oldest and the origin.
_REWRITE, _FOLD = "rewrite", "fold"
# Above this many distinct locator combinations, the table is read without a data-skipping filter.
_MAX_LOCATIONS = 256


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    Rows with the same `key` are replaced together. `folders` are the partition columns. Rows with the
    same `cluster` values are co-located in few files, and each file is sorted by `order`. `locators` are
    data-skipping columns that let small updates prune files and pages; they must be constant per key.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    folders: Sequence[str] = ()
    cluster: Sequence[str] = ()
    order: Sequence[str] = ()
    locators: Sequence[str] = ()

    @property
    def is_nested(self) -> bool:
        return len(self.folders) > 1


class Table:
    """A Parquet table under `root`. Write methods return the written rows, read back from storage."""

    def __init__(self, spark: SparkSession, root: str, layout: TableSpec):
        self.spark, self.layout = spark, layout
        self.path = f"{root}/{layout.name}"
        self._key = list(layout.key)

    def exists(self) -> bool:
        return any(kind != _STARTED for _, kind in self._markers())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        live_revisions = self._live_revisions()
        if not live_revisions:
            return create_empty_df(self.spark, self.layout.schema)
        return self._without_retired(
            self._stored(live_revisions), live_revisions
        ).select(*self.layout.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned by the locator values of the materialized `df`. May return extra rows."""
        return self.read().filter(self._near(df)) if self.exists() else self.read()

    def keys_near(self, df: DataFrame) -> DataFrame:
        """Return a distinct superset of the keys in `read_near`. Superseded rows are included to avoid a join."""
        live_revisions = self._live_revisions()
        stored_df = (
            self._stored(live_revisions).filter(self._near(df))
            if live_revisions
            else self.read()
        )
        return stored_df.select(*self._key).distinct()

    def read_stream(self, options: Mapping[str, object]) -> DataFrame:
        """Read the current snapshot as a stream. On restart, the stream picks up newly committed revisions.

        Resuming only works within one `generation`. Rows already consumed are not retracted when replaced.
        """
        schema = self.layout.schema
        partition_cols = self.layout.folders
        live_revisions = self._live_revisions()
        # A file stream requires partition columns last in the schema, in directory order.
        base_schema = columns(
            *(field for field in schema if field.name not in partition_cols),
            revision=LONG,
        )
        reader = self.spark.readStream.schema(
            columns(*base_schema, *(schema[name] for name in partition_cols))
        )
        reader = reader.options(**options, basePath=f"{self.path}/rows")
        df = reader.parquet(
            f"{self.path}/rows/revision={{{','.join(map(str, live_revisions))}}}"
        )
        if origin_path := self.origin():
            origin_df = stream_parquet(self.spark, origin_path, schema, options)
            df = df.unionByName(origin_df.withColumn("revision", lit(0).cast(LONG)))
        return self._without_retired(df, live_revisions).select(*schema.names)

    def generation(self) -> int:
        """Return the revision of the latest non-incremental change (a rewrite or in-place import), or 0."""
        return max(
            (
                revision
                for revision, kind in self._markers()
                if kind in (_REWRITE, _ORIGIN)
            ),
            default=0,
        )

    def live_markers(self) -> list[str]:
        """Return the commit marker names of the live revisions."""
        return [
            _format_marker_name(revision, kind)
            for revision, kind in self._live_revisions().items()
        ]

    def source(self) -> str | None:
        """Return the path that the table imported data from, if any."""
        markers = (
            _format_marker_name(revision, kind)
            for revision, kind in self._markers()
            if kind in (_ORIGIN, _COPY)
        )
        return next(
            (self._log.read_text(marker).split("\n")[-1] for marker in markers), None
        )

    def origin(self) -> str | None:
        """Return the path of the files imported in place, if they are still part of the table."""
        return self.source() if _ORIGIN in self._live_revisions().values() else None

    def adopt(self, parquet_path: str) -> None:
        """Import existing Parquet files in place as the table's oldest rows, without copying or modifying them.

        Keys already written to the table take precedence.
        """
        if self.source():
            raise FileExistsError(
                f"The table at {self.path} has already been started from {self.source()}"
            )
        Folder(self.spark, f"{self.path}/rows").create()
        revision = 0
        if live_revisions := self._live_revisions():
            revision = self._start()
            self._retire(revision, self._touched_keys(live_revisions))
        self._mark(revision, _ORIGIN, parquet_path)

    def adopt_copy(self, source_path: str, df: DataFrame) -> DataFrame:
        """Like `adopt`, but copy the rows. Use this when the data at `source_path` can still change."""
        if live_revisions := self._live_revisions():
            df = df.join(
                self._touched_keys(live_revisions).distinct(), self._key, "left_anti"
            )
        return self._publish(self._write(df), _COPY, source_path)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without checking for existing keys."""
        return self._publish(self._write(df), _APPEND)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows by key without reading the table (merge-on-read).

        Readers compare each row with every upserted row for its key, so use `replace` for keys with many rows.
        """
        return self._publish(self._write(df), _UPSERT)

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Like `upsert`, but write tombstones for the replaced keys, so readers anti-join against a small key set.

        If `keys` is omitted, they are found with one scan of the key columns, pruned by locator values.
        """
        revision = self._write(df)
        if not self.exists():
            return self._publish(revision, _APPEND)
        if keys is None:
            written_df = self._scan("rows", [revision])
            keys = self.keys_near(written_df).join(
                written_df.select(*self._key).distinct(), self._key, "left_semi"
            )
        self._retire(revision, keys)
        return self._publish(
            revision,
            _APPEND if self._scan("retired", [revision]).isEmpty() else _REPLACE,
        )

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table. The previous snapshot stays readable until the write commits."""
        return self._publish(self._write(df), _REWRITE)

    def compact(self, max_revisions: int = 1) -> None:
        """Compact the table into one revision of large files if it has more than `max_revisions` live revisions."""
        if len(self._live_revisions()) > max_revisions:
            self.rewrite(self._in_large_files(self.read()))

    def compact_recent(self, max_revisions: int = 1) -> None:
        """Like `compact`, but skip the oldest revision to avoid rewriting the base data. Streams are not reset."""
        live_revisions = self._live_revisions()
        recent_revisions = {
            rev: live_revisions[rev]
            for rev in sorted(live_revisions)[1:]
            if live_revisions[rev] != _ORIGIN
        }
        if len(recent_revisions) > max_revisions:
            revision = self._write(
                self._in_large_files(
                    self._without_retired(
                        self._stored(recent_revisions), live_revisions
                    )
                )
            )
            empty_df = create_empty_df(self.spark, self.layout.schema).select(
                *self._key, lit(0)
            )
            self._retire(
                revision,
                reduce(DataFrame.union, self._retired_keys(recent_revisions), empty_df),
            )
            self._publish(revision, _FOLD)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted revisions, which are safe to delete between jobs."""
        live_dirs = {f"revision={revision}" for revision in self._live_revisions()}
        return sorted(
            f"{self.path}/{part}/{name}"
            for part in ("rows", "retired")
            for name in Folder(self.spark, f"{self.path}/{part}").names_descending(
                "revision=[0-9]*"
            )
            if name not in live_dirs
        )

    @cached_property
    def _log(self) -> Folder:
        return Folder(self.spark, f"{self.path}/log")

    def _markers(self) -> Iterator[tuple[int, str]]:
        """Yield `(revision, kind)` for each log entry, newest first."""
        for name in self._log.names_descending("[0-9]*"):
            revision, _, kind = name.partition(".")
            yield int(revision), kind

    def _live_revisions(self) -> dict[int, str]:
        """Return `{revision: kind}` for the committed revisions not superseded by a rewrite or compaction."""
        revisions = {}
        for rev, kind in self._markers():
            if kind != _STARTED:
                revisions[rev] = kind
            if kind == _REWRITE:
                break
        oldest = min(revisions, default=0)
        last_compaction = max(
            (rev for rev, kind in revisions.items() if kind == _FOLD), default=0
        )
        return {
            rev: kind
            for rev, kind in revisions.items()
            if not oldest < rev < last_compaction or kind == _ORIGIN
        }

    def _near(self, df: DataFrame) -> Column:
        locators = self.layout.locators
        if (
            not locators
            or len(
                locator_rows := df.select(*locators).distinct().take(_MAX_LOCATIONS + 1)
            )
            > _MAX_LOCATIONS
        ):
            return lit(True)
        return reduce(
            and_,
            (
                col(name).isin(sorted({row[name] for row in locator_rows}))
                for name in locators
            ),
        )

    def _in_large_files(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.layout.folders, *self.layout.order[:1])

    def _scan(self, part: str, revisions: Sequence[int]) -> DataFrame:
        base_path = f"{self.path}/{part}"
        schema = columns(*self.layout.schema, revision=LONG)
        paths = [f"{base_path}/revision={revision}" for revision in revisions]
        if part == "rows" and self.layout.is_nested:
            return read_nested(
                self.spark, paths, schema, ["revision", *self.layout.folders]
            )
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _stored(self, revisions: Mapping[int, str]) -> DataFrame:
        written_revisions = [
            revision for revision, kind in revisions.items() if kind != _ORIGIN
        ]
        dfs = [self._scan("rows", written_revisions)] if written_revisions else []
        if _ORIGIN in revisions.values():
            origin_df = self.spark.read.schema(self.layout.schema).parquet(
                self.source()
            )
            dfs.append(origin_df.withColumn("revision", lit(0).cast(LONG)))
        return reduce(DataFrame.unionByName, dfs)

    def _retired_keys(self, revisions: Mapping[int, str]) -> list[DataFrame]:
        """Return tombstone DataFrames that pair each key with the `revision` before which its rows are superseded."""
        # An origin's tombstones apply only to the imported rows, which are treated as revision 0.
        tombstone_sources = (
            ("rows", [_UPSERT], col("revision")),
            ("retired", [_REPLACE, _FOLD], col("revision")),
            ("retired", [_ORIGIN], lit(1)),
        )
        return [
            self._scan(part, matching_revisions).select(
                *self._key, cutoff.alias("revision")
            )
            for part, kinds, cutoff in tombstone_sources
            if (
                matching_revisions := [
                    revision for revision, kind in revisions.items() if kind in kinds
                ]
            )
        ]

    def _touched_keys(self, revisions: Mapping[int, str]) -> DataFrame:
        dfs = [self._stored(revisions), *self._retired_keys(revisions)]
        return reduce(DataFrame.union, (df.select(*self._key) for df in dfs))

    def _without_retired(
        self, df: DataFrame, revisions: Mapping[int, str]
    ) -> DataFrame:
        tombstone_dfs = self._retired_keys(
            {revision: revisions[revision] for revision in sorted(revisions)[1:]}
        )
        column_names = [*self._key, "revision"]
        if not tombstone_dfs:
            return df
        tombstones = reduce(DataFrame.union, tombstone_dfs).toDF(
            *(f"retired_{name}" for name in column_names)
        )
        key_conditions = [col(name) == col(f"retired_{name}") for name in self._key]
        return df.join(
            tombstones,
            [*key_conditions, col("revision") < col("retired_revision")],
            "left_anti",
        )

    def _start(self) -> int:
        revision = 1 + next((rev for rev, _ in self._markers()), 0)
        self._log.create_empty(_format_marker_name(revision, _STARTED))
        return revision

    def _retire(self, revision: int, keys: DataFrame) -> None:
        keys.select(*self._key).distinct().write.parquet(
            f"{self.path}/retired/revision={revision}"
        )

    def _write(self, df: DataFrame) -> int:
        layout, revision = self.layout, self._start()
        df = df.select(*layout.schema.names).to(layout.schema)
        if layout.cluster:
            # Unlike repartition, the rebalance hint splits skewed partitions across tasks.
            df = df.hint("rebalance", *layout.cluster)
        path = f"{self.path}/rows/revision={revision}"
        if layout.is_nested:
            write_nested(df, path, layout.folders, layout.order)
            return revision
        if layout.order:
            df = df.sortWithinPartitions(*layout.folders, *layout.order)
        df.write.partitionBy(*layout.folders).option("compression", "zstd").parquet(
            path
        )
        return revision

    def _mark(self, revision: int, kind: str, source_path: str) -> None:
        # The first line repeats the marker's file name so that the log can be read as text from SQL.
        self._log.create_text(
            _format_marker_name(revision, kind),
            f"{_format_marker_name(revision, kind)}\n{source_path}",
        )

    def _publish(self, revision: int, kind: str, source_path: str = "") -> DataFrame:
        self._mark(revision, kind, source_path)
        return self._scan("rows", [revision]).select(*self.layout.schema.names)


def _format_marker_name(revision: int, kind: str) -> str:
    return f"{revision:010d}.{kind}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Read plain Parquet as a stream. `path` is wrapped in a glob so that it can be a file or a directory."""
    parent, _, name = path.rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}/{{{name}}}")
    )
