"""Store token ids as Parquet list columns, laid out for selective reads.

Files hold disjoint, sorted `doc_id` ranges. Row groups and pages are small and carry statistics and
page indexes, so a filter on `doc_id` reads only the matching pages. Lengths and offsets are stored in
separate columns, so the full index can be read without scanning any tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from crm_lake.llm.arrays import Batches, to_list_array, list_lengths, lengths_to_offsets
from crm_lake.llm.frames import (
    configure_python_workers,
    broadcast_if_small,
    text_or_empty,
)
from crm_lake.llm.tasks import map_batches
from crm_lake.llm.word_encoder import WordEncoder
from crm_lake.operators.columns import alias_columns

# `offset` is a document's token offset within its shard; `start` is the shard's global token offset.
_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings. Token ids use "dictionary" encoding (about two bytes each) or "delta" encoding."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"An encoding is dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # One document can fill a page, so sizes are checked every few rows rather than every hundred.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


def write_tokens(
    docs: DataFrame,
    encoder: WordEncoder,
    output_dir: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize documents (doc_id, text), append `end_id`, and write them to a new directory sorted by `doc_id`.

    Writes `tokens` with one file per shard, followed by `shards`, which marks the output as complete.
    Each document produces one row regardless of length; null or empty text yields only `end_id`. No rows are
    dropped: null ids sort first and duplicate ids are ordered by text. Other columns are ignored.
    Empty input produces empty tables.
    """
    spark = configure_python_workers(docs.sparkSession)

    def encode_batches(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in batches:
            ids = encoder.encode_texts(batch["text"])
            lengths = list_lengths(ids)
            offsets = lengths_to_offsets(lengths + 1)
            ids_with_eos = to_list_array(
                offsets, np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
            )
            index_cols = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    **index_cols,
                    "ids": ids_with_eos,
                }
            )
            tokens_written += offsets[-1]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokens = map_batches(
        sorted_texts.withColumn("shard", spark_partition_id()),
        encode_batches,
        _TOKENS_SCHEMA,
    )
    tokens.write.options(**layout.options()).parquet(f"{output_dir}/tokens")

    shard_aggs = alias_columns(
        first_doc_id=F.min("doc_id"),
        last_doc_id=F.max("doc_id"),
        n_documents=count("*"),
        n_tokens=F.sum("n_tokens"),
    )
    shards = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{output_dir}/tokens")
        .groupBy("shard")
        .agg(*shard_aggs)
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", shard_start).write.parquet(f"{output_dir}/shards")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the page indexes, and the `ids` column is pruned when unused.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{input_dir}/shards")
        .select("shard", "start")
    )
    tokens = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{input_dir}/tokens")
        .join(broadcast_if_small(shards), "shard")
    )
    return tokens.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
