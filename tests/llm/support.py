"""Helpers for building small synthetic corpora, and reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crm_lake.expected import expected_sql
from crm_lake.llm.frames import BROADCAST_ROWS_SETTING
from tests.support import assert_same_table, frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id node key row size score count n ids digest label features prediction rank position target".split()
# Force every operator join onto its large-input code path, and give every task many Arrow batches.
LARGE_INPUT_SETTINGS = {
    BROADCAST_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_case(text: str) -> str:
    return text.translate(_LOWER_CASE)


def generate_words(
    rng: random.Random, n_words: int, n_different: int = 100_000
) -> list[str]:
    """Generate random words that contain only letters."""
    return [
        str(rng.randrange(n_different)).translate(
            str.maketrans(string.digits, "aeioubdkmn")
        )
        for _ in range(n_words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, records: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(frame(spark, schema, records).repartition(3))


def max_by_id(records: Iterable[tuple]) -> dict:
    """Deduplicate (id, content) rows, dropping null IDs and keeping the maximum content for each ID."""
    sorted_rows = sorted(
        (row for row in records if row[0] is not None),
        key=lambda row: (row[1] is not None, row[1] or ""),
    )
    return dict(sorted_rows)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_duckdb(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that a job's result matches its DuckDB reference query."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(expected_sql(job)).to_arrow_table()
    assert expected.num_rows
    assert_same_table(job(spark, data_dir).toArrow(), expected)


def area_under_curve(scores_and_labels: list[tuple[float, int]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
