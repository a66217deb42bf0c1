"""Exact deduplication by tree-merging sorted digest runs, using only built-in functions.

Texts are read once and never shuffled. The input partitions are the leaves of a binomial tree, and each
holds a sorted run of its digests. In round r, nodes whose ids differ only in bit r exchange and merge
their runs. Each shuffle covers two rounds, so four runs are merged at once. Digests are also partitioned
into ranges, each with its own tree, which bounds the run length even at a root.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from crm_lake.llm.frames import deduplicate_by_id, text_or_empty, workspace
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.sources.scratch import materialize

_ROUNDS, _ROUNDS_PER_SHUFFLE = 4, 2
_MIN_RANGES = 1024


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    digest: Callable[[Column], Column] = sha256,
    run_length: int = 20_000,
) -> DataFrame:
    """Group documents (doc_id, text) with identical text, keeping the "smallest" or "largest" id per group.

    Returns each `doc_id` with `keep_id`, `group_size`, `kept` and the binary `digest` of its text. At every
    tree level, entries with the same digest merge only if their length and a second, independent hash also match.

    Null text is treated as an empty string, and texts are compared in full regardless of length. Rows with
    a null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty
    input returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep!r}")
    # The merge keeps the minimum rank. Bitwise NOT reverses the id order and is its own inverse.
    rank_fn = bitwise_not if keep == "largest" else col
    text = text_or_empty()
    fingerprint = struct(
        *alias_columns(
            digest=digest(text), n_bytes=octet_length(text), witness=xxhash64(text)
        )
    )
    with workspace(docs.sparkSession):
        deduped = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
        leaf_id = spark_partition_id() % (1 << _ROUNDS)
        digests = materialize(
            deduped.select(
                "doc_id", *alias_columns(fingerprint=fingerprint, node=leaf_id)
            )
        )

    n_ranges = max(_MIN_RANGES, math.ceil(digests.count() / run_length))
    runs = _build_sorted_runs(digests.withColumn("rank", rank_fn("doc_id")), n_ranges)
    for _ in range(_ROUNDS // _ROUNDS_PER_SHUFFLE):
        runs = _merge_runs(runs)

    duplicate_groups = runs.select(inline("run")).filter("n > 1")
    keep_id = coalesce(rank_fn("rank"), "doc_id")
    return skew_safe_join(digests, duplicate_groups, ["fingerprint"]).select(
        "doc_id",
        *alias_columns(
            keep_id=keep_id,
            group_size=coalesce("n", lit(1)),
            kept=keep_id == col("doc_id"),
        ),
        "fingerprint.digest",
    )


def _build_sorted_runs(digests: DataFrame, n_ranges: int) -> DataFrame:
    """Build a sorted `run` per digest range and leaf. Duplicates are combined map-side, before the shuffle."""
    entries = digests.groupBy("node", "fingerprint").agg(
        *alias_columns(rank=F.min("rank"), n=count("*"))
    )
    by_range = entries.groupBy(
        pmod(xxhash64("fingerprint.digest"), lit(n_ranges)).alias("range"), "node"
    )
    return by_range.agg(
        sort_array(collect_list(struct("fingerprint", "rank", "n"))).alias("run")
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sibling runs in one shuffle, keeping the first (minimum-rank) entry for each fingerprint."""
    by_parent = runs.groupBy(
        "range", shiftright("node", _ROUNDS_PER_SHUFFLE).alias("node")
    )
    # Spark sorts arrays with a natural merge sort, which amounts to a k-way merge on presorted runs.
    merged = by_parent.agg(sort_array(flatten(collect_list("run"))).alias("run"))

    def combine_duplicates(entry: Column, pos: Column) -> Column:
        is_first = ~entry["fingerprint"].eqNullSafe(get("run", pos - 1)["fingerprint"])
        lookahead = [
            get("run", pos + offset) for offset in range(1 << _ROUNDS_PER_SHUFFLE)
        ]
        n = sum(
            when(other["fingerprint"] == entry["fingerprint"], other["n"]).otherwise(0)
            for other in lookahead
        )
        return when(is_first, entry.withField("n", n))

    return merged.withColumn("run", array_compact(transform("run", combine_duplicates)))
