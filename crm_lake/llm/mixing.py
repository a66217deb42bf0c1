"""Mix sources by target weight and distribute the result across shuffled shards, using only built-in functions.

Each source's documents are concatenated in random order, repeated up to the source's target size, and split
into blocks. A splitting tree allocates each source's block quota across the shards. Each shard then takes its
own range of the source's permuted blocks and shuffles its documents locally. Planning moves only ids and sizes;
`apply_mixture` joins the texts back. All randomness is hash-based, so reruns and task retries are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rank,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crm_lake.llm.frames import (
    deduplicate_by_id,
    broadcast_if_small,
    text_or_empty,
    workspace,
)
from crm_lake.llm.splitting_tree import split_quotas
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import get_group_limit, skew_safe_join
from crm_lake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A prime larger than any quota, so multiplying by it modulo the quota permutes the blocks.
_PRIME = (1 << 61) - 1
_MIN_RANGE_BITS = 8


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: `documents` (doc_id, source, size, source_size, target), `draws` (shard, position, doc_id, size)."""

    documents: DataFrame
    draws: DataFrame


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return (source, weight) rows by repeating `cycle` over the sources in code point order, nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    shard_words: int = 1 << 21,
    block_words: int = 1 << 11,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `volume` times the word count of `docs` (doc_id, source, text), allocated by `weights`.

    A source's target is capped at `max_epochs` times its size, and the excess is redistributed by weight.
    Documents are never truncated, and draw counts within a source differ by at most one, so a source
    misses its target by at most half a document. The source table (one row per source) is assumed
    to fit in a single task; individual sources can be any size.

    Null is treated as its own source. Sources without a positive weight get a target of 0, and duplicate weights
    are summed. Null or blank texts have size 0 and are never sampled. Rows with a null id are dropped, and ids are
    deduplicated by keeping the greatest text. Other columns are ignored. Empty input yields an empty mixture.
    """
    with workspace(docs.sparkSession) as stage:
        deduped = deduplicate_by_id(
            docs.select("doc_id", "source", "text"), "doc_id", "text"
        )
        size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        doc_sizes = materialize(
            deduped.select("doc_id", struct("source").alias("key"), size.alias("size"))
        )
        sources = materialize(
            _compute_source_targets(doc_sizes, weights, volume, max_epochs)
        )
        documents = doc_sizes.join(sources, "key")

        (max_documents,) = sources.agg(F.max("n_documents")).first()
        range_bits = max(
            _MIN_RANGE_BITS,
            ((max_documents or 0) // get_group_limit(docs.sparkSession)).bit_length(),
        )
        doc_offsets = stage(
            _with_start_offsets(documents.filter("size > 0"), range_bits, seed)
        )
        draws = materialize(
            _draw_documents(doc_offsets).withColumn(
                "block", expr(f"start div {block_words}")
            )
        )

    quotas = materialize(
        draws.groupBy("source_no").agg((F.max("block") + 1).alias("quota"))
    )
    (n_blocks,) = quotas.agg(F.sum("quota")).first()
    n_shards = max(1, math.ceil((n_blocks or 0) * block_words / shard_words))
    sharded = draws.join(
        _assign_blocks_to_shards(quotas, n_shards, seed), ["source_no", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "doc_id", "start"), "doc_id", "start"
    )
    return Mixture(
        documents.select("doc_id", "key.source", "size", "source_size", "target"),
        sharded.select(
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
            "doc_id",
            "size",
        ),
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row of `docs` per draw, partitioned by shard and sorted by position within each shard."""
    deduped = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    sampled = deduped.join(broadcast_if_small(materialize(mixture.draws)), "doc_id")
    return (
        sampled.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by weighted water-filling up to the requested volume."""
    sizes = doc_sizes.groupBy("key").agg(
        *alias_columns(source_size=F.sum("size"), n_documents=count("*"))
    )
    source_weights = weights.groupBy(struct("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.join(source_weights, "key", "left").withColumns(
        {"weight": greatest("weight", lit(0.0)), "cap": col("source_size") * max_epochs}
    )
    # Sources reach their caps in this order. Each row's level assumes earlier sources are capped and the rest share
    # the remaining volume. Assuming too few or too many are capped lowers the level, so the maximum is the true one.
    window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = (
        volume * F.sum("source_size").over(full_window)
        - F.sum("cap").over(window)
        + col("cap")
    )
    remaining_weight = (
        F.sum("weight").over(full_window) - F.sum("weight").over(window) + col("weight")
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    target = least(
        "cap", coalesce(col("weight") * F.max("level").over(full_window), lit(0.0))
    )
    return levels.select(
        "key",
        "source_size",
        "n_documents",
        *alias_columns(target=target, source_no=rank().over(window)),
    )


def _with_start_offsets(docs: DataFrame, range_bits: int, seed: int) -> DataFrame:
    """Add `start`, each document's word offset in its source's random order, using a range-partitioned prefix sum."""
    sort_key = xxhash64(lit(seed), "doc_id")
    sort_cols = alias_columns(lot=sort_key, range=shiftright(sort_key, 64 - range_bits))
    bucketed = docs.select(
        "doc_id", "source_no", "size", "source_size", "target", *sort_cols
    )
    totals = bucketed.groupBy("source_no", "range").agg(F.sum("size").alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - col("total")
    local_offset = F.sum("size").over(
        Window.partitionBy("source_no", "range").orderBy("lot", "doc_id")
    ) - col("size")
    joined = bucketed.join(
        totals.select("source_no", "range", range_offset.alias("before")),
        ["source_no", "range"],
    )
    return joined.withColumn("start", col("before") + local_offset).drop(
        "lot", "range", "before"
    )


def _draw_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document draw, with its `start` offset in the source's sampled output.

    The final partial epoch takes documents while they fit, then at most one later document that best closes the gap.
    """
    docs = docs.withColumn("epochs", floor(col("target") / col("source_size")))
    docs = docs.withColumn("last_start", expr("epochs * source_size + start"))
    fits = expr("last_start + size <= target")
    repeated = docs.withColumn("epoch", explode(sequence(lit(0), "epochs")))
    base_draws = repeated.filter((col("epoch") < col("epochs")) | fits)

    gaps = (
        docs.filter(~fits)
        .groupBy("source_no")
        .agg(F.min("last_start").alias("gap_start"))
    )
    candidates = skew_safe_join(
        docs.filter(~fits), gaps, ["source_no"], "inner"
    ).filter("size < 2 * (target - gap_start)")
    error = expr("abs(gap_start + size - target)").alias("miss")
    best = candidates.groupBy("source_no").agg(
        F.min(struct(error, "start", "doc_id", "size", "gap_start")).alias("best")
    )
    return base_draws.selectExpr(
        "source_no", "doc_id", "size", "epoch * source_size + start AS start"
    ).union(best.select("source_no", "best.doc_id", "best.size", "best.gap_start"))


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each block to a `shard`. An affine permutation maps the shards' disjoint slots to disjoint blocks."""
    ranges = split_quotas(quotas, n_shards, seed).join(quotas, "source_no")
    slots = ranges.withColumn(
        "slot", explode(sequence("first", col("first") + col("n") - 1))
    )
    permuted = col("slot").cast("decimal(18, 0)") * _PRIME + xxhash64(
        lit(seed), "source_no"
    )
    return slots.select(
        "shard", "source_no", pmod(permuted, "quota").cast("long").alias("block")
    )
