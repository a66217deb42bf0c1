"""Read run requests and commands from a table or a directory of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    least,
    struct,
    to_json,
    xxhash64,
)

from crm_lake.sources.lake import read_table
from crm_lake.sources.table import TableSpec


def read_inbox(
    spark: SparkSession, data_dir: str, table_spec: TableSpec, jsonl_dir: str | None
) -> DataFrame:
    """Read messages, deduplicate them by id and add the sort key `turn` (`requested_at`, then id).

    For JSON input, a missing id defaults to a content hash, so identical lines are treated as duplicates.
    A missing or future `requested_at` is replaced with the current time.
    """
    (id_column,) = table_spec.key
    if jsonl_dir is None:
        messages = read_table(spark, data_dir, table_spec)
    else:
        raw_messages = (
            spark.read.schema(table_spec.schema)
            .options(timeZone="UTC", mode="FAILFAST")
            .json(jsonl_dir)
        )
        messages = raw_messages.withColumns(
            {
                id_column: coalesce(
                    id_column, xxhash64(to_json(struct(*raw_messages.columns)))
                ),
                "requested_at": least("requested_at", current_timestamp()),
            }
        )
    return messages.dropDuplicates([id_column]).withColumn(
        "turn", struct("requested_at", id_column)
    )
