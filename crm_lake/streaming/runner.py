"""Helpers for reading tables as streams and running streaming queries with durable checkpoints."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crm_lake.session import default_settings, configure_session
from crm_lake.sources.files import Folder
from crm_lake.sources.lake import Lake, get_plain_table_path
from crm_lake.sources.scratch import new_scratch_path
from crm_lake.sources.table import TableSpec, Table, create_empty_df, stream_parquet

BATCH_BYTES_SETTING = "spark.crm_lake.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a lake table or plain Parquet table as a stream, using its declared schema."""
    table = Table(configure_session(spark), data_dir, spec)
    parquet_path = get_plain_table_path(data_dir, spec)
    # Split any backlog into bounded micro-batches, and never skip a file because of its age.
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    if table.exists():
        return table.read_stream(options)
    if Folder(spark, parquet_path).exists():
        return stream_parquet(spark, parquet_path, spec.schema, options)
    raise FileNotFoundError(f"No table {spec.name} under {data_dir}")


def deduplicate_stream(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    Streaming deduplication shuffles every duplicate to the task that holds its key's state. Each Arrow
    batch is therefore deduplicated before the shuffle, so that a hot key does not overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_cols)


def get_stream_name(
    spark: SparkSession, job_name: str, data_dir: str, inputs: Sequence[TableSpec]
) -> str:
    """Return the job's stream name, which changes whenever an input table is rewritten."""
    generations = [Table(spark, data_dir, spec).generation() for spec in inputs]
    return (
        "-".join([job_name, *map(str, generations)]) if any(generations) else job_name
    )


def run_stream(
    lake: Lake,
    job_name: str,
    data_dir: str,
    inputs: Sequence[TableSpec],
    outputs: Sequence[TableSpec],
    build_writer: Callable[..., DataStreamWriter],
    every: str | None = None,
) -> None:
    """Call `build_writer` with one stream per input and run the resulting query.

    The query processes all available data or, if `every` is set, runs at that interval until stopped.
    Without a checkpoint, inputs are read from the beginning, so the `outputs` are truncated first.
    """
    spark = lake.spark

    def run_job(trigger_interval: str | None) -> None:
        checkpoint_dir = f"{lake.state_dir}/streams/{get_stream_name(spark, job_name, data_dir, inputs)}"
        writer = build_writer(*(read_stream(spark, data_dir, spec) for spec in inputs))
        if not Folder(spark, f"{checkpoint_dir}/offsets").exists():
            for spec in outputs:
                if lake[spec].exists():
                    lake[spec].rewrite(create_empty_df(spark, spec.schema))
        _run_query(spark, writer, checkpoint_dir, trigger_interval)

    if every and any(Table(spark, data_dir, spec).exists() for spec in inputs):
        # Only the log identifies a lake table's live files, so each trigger rereads it and processes new revisions.
        polling_writer = (
            spark.readStream.format("rate")
            .load()
            .writeStream.foreachBatch(lambda *_: run_job(None))
        )
        _run_query(spark, polling_writer, new_scratch_path(spark, "ticks"), every)
    else:
        run_job(every)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> None:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_update_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Create an update-mode writer that calls `process_batch` with each micro-batch's updated rows and ID.

    After a failure, Spark replays the last micro-batch with the same rows, so `process_batch` must be idempotent.
    """
    return df.writeStream.outputMode("update").foreachBatch(process_batch)
