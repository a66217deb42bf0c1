"""Read and write Hive-style (`name=value`) partitioned Parquet with many, mostly small, per-tenant partitions.

Spark's partition discovery holds every partition on the driver and takes time quadratic in their number. On a
mounted file system, Hadoop without its native library also spawns a process for each file and directory it
creates. On such file systems Spark therefore only distributes and sorts the work, and tasks write, list and read
the files with Arrow. Other stores use Spark's connectors with partition discovery disabled. The layout is the same.
"""

import os
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crm_lake.schemas import TEXT, columns
from crm_lake.session import default_settings
from crm_lake.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

# How Spark and Hive encode null or empty values and special characters in partition directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPES = {code: f"%{code:02X}" for code in (*range(32), *b"\"#%'*/:=?\\\x7f{[]^")}
_BATCH_ROWS = 4096
# List nested directories in a single job from the root, instead of one job per subdirectory with many children.
_PARALLEL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1"
}


def write_nested(
    df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> None:
    """Write `df` to the new directory `path`, as one compressed file per task and partition, sorted by `sort_cols`."""
    target = Folder(df.sparkSession, path)
    root = target.mounted_path()
    partition_values = {
        name: coalesce(
            nullif(col(name).cast("string"), lit("")), lit(_HIVE_DEFAULT_PARTITION)
        )
        for name in partition_cols
    }
    df = df.withColumns(partition_values).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    if root is None:
        df.write.partitionBy(*partition_cols).option("compression", "zstd").parquet(
            path
        )
        return
    file_schema = to_arrow_schema(df.drop(*partition_cols).schema)

    def write_batches(batches: Batches) -> Batches:
        if not os.path.isdir(root):
            raise FileNotFoundError(
                f"{root} is not in a folder that all executors share"
            )
        for partition_path, slices in groupby(
            _split_by_partition(batches, partition_cols, file_schema), itemgetter(0)
        ):
            _write_file(
                f"{root}/{partition_path}", map(itemgetter(1), slices), file_schema
            )
        return iter(())

    os.makedirs(root)
    df.mapInArrow(write_batches, df.schema).write.format("noop").mode("append").save()
    target.create_empty("_SUCCESS")


def _split_by_partition(
    batches: Batches, partition_cols: Sequence[str], file_schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at partition boundaries and yield (partition path, slice) pairs."""
    for batch in filter(len, batches):
        is_boundary = reduce(
            pc.or_,
            (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in partition_cols
            ),
        )
        offsets = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        partitions = batch.select(partition_cols).take(offsets)
        data = batch.select(file_schema.names).cast(file_schema)
        for partition, (start, end) in zip(
            partitions.to_pylist(), pairwise([*offsets, len(batch)])
        ):
            yield "/".join(
                f"{name}={value.translate(_ESCAPES)}"
                for name, value in partition.items()
            ), data[start:end]


def _write_file(folder: str, batches: Batches, schema: pa.Schema) -> None:
    """Write a Parquet file atomically. All attempts of a task use the same final name, so retries are idempotent."""
    task_context = TaskContext.get()
    temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
    os.makedirs(folder, exist_ok=True)
    with (
        pa.output_stream(temp_path, buffer_size=1 << 16) as stream,
        pq.ParquetWriter(
            stream,
            schema,
            compression="zstd",
            store_schema=False,
            write_page_checksum=True,
        ) as writer,
    ):
        for batch in batches:
            writer.write_batch(batch)
    os.replace(
        temp_path, f"{folder}/part-{task_context.partitionId():05d}.zstd.parquet"
    )


def read_nested(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Read the columns in `schema` from all files under `paths`, which are top-level partition directories.

    There is no predicate pushdown or column pruning on a mounted file system, so declare only the columns needed.
    """
    parent_dirs = [Folder(spark, path).mounted_path() for path in paths]
    file_schema = columns(
        *(field for field in schema if field.name not in partition_cols)
    )
    if None in parent_dirs:
        with default_settings(spark, _PARALLEL_LISTING_SETTINGS):
            df = (
                spark.read.schema(file_schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        df = df.withColumns(
            {
                name: _parse_partition_value(levels_up)
                for levels_up, name in enumerate(reversed(partition_cols), 1)
            }
        )
        return df.select(*(col(field.name).cast(field.dataType) for field in schema))
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for file_path in batch["value"].to_pylist():
                yield from _read_file(file_path, arrow_schema, partition_cols)

    # Only the last partition level grows with the number of tenants, so list the others on the driver.
    for _ in partition_cols[1:-1]:
        parent_dirs = [
            child for parent in parent_dirs for child in _list_children(parent)
        ]
    return _list_files(spark, parent_dirs).mapInArrow(read_files, schema)


def _parse_partition_value(levels_up: int) -> Column:
    """Parse the partition value from the directory name `levels_up` levels above a row's source file."""
    value = substring_index(
        substring_index("_metadata.file_path", "/", -levels_up - 1), "/", 1
    )
    value = substring_index(value, "=", -1)
    # The value is percent-encoded twice: in the directory name and again in the URI. Neither uses "+" for a space.
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return nullif(value, lit(_HIVE_DEFAULT_PARTITION))


def _list_children(folder: str) -> Iterator[str]:
    with os.scandir(folder) as entries:
        yield from (
            entry.path for entry in entries if not entry.name.startswith((".", "_"))
        )


def _list_files(spark: SparkSession, parent_dirs: Sequence[str]) -> DataFrame:
    """List the files in the subdirectories of `parent_dirs`, hash-partitioned to spread large directories over tasks.

    The listing uses an RDD, whose size Spark does not estimate. Spark would otherwise estimate the size of
    the data from the short list of paths, and broadcast it in a join.
    """
    sc = spark.sparkContext
    n_partitions = max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    leaf_dirs = (
        sc.parallelize(parent_dirs)
        .flatMap(_list_children)
        .distinct(sc.defaultParallelism)
    )
    return spark.createDataFrame(
        leaf_dirs.flatMap(_list_children).distinct(n_partitions), TEXT
    )


def _read_file(path: str, schema: pa.Schema, partition_cols: Sequence[str]) -> Batches:
    decoded_values = (
        unquote(name.partition("=")[2])
        for name in path.split("/")[-len(partition_cols) - 1 : -1]
    )
    partition_values = {
        name: pa.scalar(
            None if value == _HIVE_DEFAULT_PARTITION else value, pa.string()
        )
        for name, value in zip(partition_cols, decoded_values)
    }
    file_cols = [name for name in schema.names if name not in partition_values]
    with pa.OSFile(path) as stream:
        parquet_file = pq.ParquetFile(
            stream, coerce_int96_timestamp_unit="us", page_checksum_verification=True
        )
        for batch in parquet_file.iter_batches(
            _BATCH_ROWS, columns=file_cols, use_threads=False
        ):
            arrays = [
                (
                    pa.repeat(partition_values[name], len(batch))
                    if name in partition_values
                    else batch[name]
                )
                for name in schema.names
            ]
            yield pa.record_batch(arrays, schema=schema)
