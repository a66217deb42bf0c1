"""A distributed bigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The probability of a word given its context is the product of the context's back-off weight, the word's
continuation probability, and a factor that is 1 for unseen bigrams. A text's cost (negative log probability) is
therefore a sum of one term per word and one per bigram, and each term can be looked up independently.

The term table grows with the training corpus and is keyed by full 64-bit hashes. Scoring joins against it
shard by shard. Only its most frequent rows are broadcast, which keeps hot keys out of the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    pmod,
    rint,
    try_divide,
)

from crm_lake.llm.arrays import (
    Batches,
    IntArrayCodec,
    lengths_to_offsets,
    parent_indices,
    split_words,
)
from crm_lake.llm.frames import most_frequent, store, workspace
from crm_lake.llm.tasks import map_batches
from crm_lake.operators.columns import alias_columns
from crm_lake.sources.scratch import Stage, materialize

# Sentinel key marking both the start and the end of a text.
BOUNDARY = 0
# Must be odd, so that multiplying a hash by it loses no bits.
_CONTEXT_FACTOR = 0x2545F4914F6CDD1D

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Log probabilities are quantized to integer multiples of this unit, so sums do not depend on row order.
_LOG_UNIT = 2.0**-20
_MIN_SHARDS = 31
_TERMS_PER_SHARD = 1 << 20
_LOOKUPS_PER_TASK = 1 << 24
# Lookup keys take more disk than the source text. Each pass joins a subset of the shards, then frees its shuffle.
_PASSES = 3
_PACKED_SHARD_SCHEMA = "shard int, keys binary, values binary"


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text bigram offsets, context keys and word keys. A text of n > 0 words has n + 1 bigrams."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    terminated = np.insert(
        words.hashes().view(np.int64), words.offsets[1:][n_words > 0], BOUNDARY
    )
    sequence = np.concatenate([[BOUNDARY], terminated])
    return lengths_to_offsets(n_words + (n_words > 0)), sequence[:-1], sequence[1:]


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts + 1) * _CONTEXT_FACTOR + words


def _term_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text term offsets and term keys, with each bigram key followed by its word key."""
    offsets, contexts, words = word_pairs(texts)
    return 2 * offsets, np.column_stack([_pair_keys(contexts, words), words]).ravel()


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of events seen one to four times."""
    if min(n1, n2, n3, n4) > 0:
        base = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * base * n2 / n1,
            2 - 3 * base * n3 / n2,
            3 - 4 * base * n4 / n3,
        ]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(_FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. A text costs `unknown_cost` per bigram, plus the costs of its matching `terms` (key, n, cost)."""

    terms: DataFrame
    unknown_cost: float


def train_language_model(trusted_docs: DataFrame) -> LanguageModel:
    """Train a bigram model on the untruncated `text` column. With no training text, all words are equally likely.

    The vocabulary contains every observed word, plus one entry for out-of-vocabulary words.
    """

    def count_pairs(batches: Batches) -> Batches:
        for batch in batches:
            _, contexts, words = word_pairs(batch["text"])
            pairs = pa.table({"context": contexts, "word": words}).group_by(
                ["context", "word"], use_threads=False
            )
            yield from pairs.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n"}
            ).to_batches()

    with workspace(trusted_docs.sparkSession) as stage:
        partial_counts = map_batches(
            trusted_docs.select("text"), count_pairs, "context long, word long, n long"
        )
        counts = partial_counts.groupBy("context", "word").agg(F.sum("n").alias("n"))
        counts = stage(counts.sortWithinPartitions("context"))
        discounts = _fit_discounts(counts, "n")
        words, unknown_prob = _compute_continuation_probs(
            stage(_word_counts(counts)), discounts
        )

        # Within a text, every word (and the boundary) occurs equally often as a context and as a predicted word.
        factor = col("freed") / col("n") * col("continuation") / unknown_prob
        word_terms = words.select(
            col("word").alias("key"), "n", _quantized_cost(factor)
        )
        terms = word_terms.unionByName(_pair_terms(counts, words, discounts, stage))
        return LanguageModel(store(terms, "language-model"), -math.log(unknown_prob))


def _fit_discounts(df: DataFrame, count_col: str) -> np.ndarray:
    return estimate_discounts(
        *df.agg(*(count_if(col(count_col) == k) for k in (1, 2, 3, 4))).first()
    )


def _discounted_count(count_col: str, discounts: np.ndarray) -> Column:
    return (
        col(count_col) - lit(discounts.tolist())[least(count_col, lit(3)).cast("int")]
    )


def _quantized_cost(factor: Column) -> Column:
    return rint(-ln(factor) / _LOG_UNIT).cast("int").alias("cost")


def _counts_of_counts(count_col: str) -> list[Column]:
    """Build aggregates for the number of rows with a count of 1, 2 and 3+."""
    return [count_if(least(count_col, lit(3)) == k).alias(f"n{k}") for k in (1, 2, 3)]


def _discount_mass(discounts: np.ndarray) -> Column:
    """Compute the total mass removed by discounting from the counts-of-counts columns."""
    return sum(col(f"n{k}") * float(discounts[k]) for k in (1, 2, 3))


def _word_counts(counts: DataFrame) -> DataFrame:
    """Return each `word` with its count `n`, its successors' counts of counts, and its number of distinct `contexts`."""
    context_counts = counts.groupBy(col("context").alias("word")).agg(
        F.sum("n").alias("n"), *_counts_of_counts("n")
    )
    return context_counts.join(
        counts.groupBy("word").agg(count("*").alias("contexts")), "word"
    )


def _compute_continuation_probs(
    words: DataFrame, discounts: np.ndarray
) -> tuple[DataFrame, float]:
    """Return each word's discount mass (`freed`) and `continuation` probability, and the unknown-word probability."""
    # The lower-order model counts the distinct contexts preceding each word, and is also discounted.
    word_discounts = _fit_discounts(words, "contexts")
    totals = words.agg(
        *alias_columns(n_words=count("*"), n_pairs=F.sum("contexts")),
        *_counts_of_counts("contexts"),
    )
    n_words, n_pairs, discount_mass = totals.select(
        "n_words", "n_pairs", _discount_mass(word_discounts)
    ).first()
    unknown_prob = discount_mass / n_pairs / (n_words + 1) if n_words else 1.0
    word_prob = (
        _discounted_count("contexts", word_discounts) / (n_pairs or 1) + unknown_prob
    )
    return (
        words.select(
            "word",
            "n",
            *alias_columns(freed=_discount_mass(discounts), continuation=word_prob),
        ),
        unknown_prob,
    )


def _pair_terms(
    counts: DataFrame, words: DataFrame, discounts: np.ndarray, stage: Stage
) -> DataFrame:
    """Compute the term for each bigram. Statistics are broadcast for frequent words and joined for the rest."""
    keys, *word_stats = (
        column.to_numpy() for column in most_frequent(words).drop("n").toArrow().columns
    )
    frequent_words = counts.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), *word_stats)
    )

    def add_stats(batches: Batches) -> Batches:
        for batch in batches:
            index, discount_mass, continuation = frequent_words.value
            pair = batch["context"].to_numpy(), batch["word"].to_numpy()
            batch = batch.append_column("key", pa.array(_pair_keys(*pair)))
            for name, values, lookup_keys in zip(
                ("freed", "continuation"), (discount_mass, continuation), pair
            ):
                positions = index.get_indexer(lookup_keys)
                batch = batch.append_column(
                    name, pa.array(values).take(pa.array(positions, mask=positions < 0))
                )
            yield batch

    pairs = map_batches(
        counts,
        add_stats,
        "context long, word long, n long, key long, freed double, continuation double",
    )
    has_stats = col("freed").isNotNull() & col("continuation").isNotNull()
    remaining = stage(pairs.where(~has_stats))
    for name, key in (("freed", "context"), ("continuation", "word")):
        joined = (
            remaining.where(col(name).isNull())
            .drop(name)
            .join(words.select(col("word").alias(key), name), key)
        )
        remaining = remaining.where(col(name).isNotNull()).unionByName(joined)
    factor = 1 + _discounted_count("n", discounts) / col("freed") / col("continuation")
    return (
        pairs.where(has_stats)
        .unionByName(remaining)
        .select("key", "n", _quantized_cost(factor))
    )


def compute_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_words` and `perplexity` (null if no words) for documents (doc_id, text) with unique ids."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(spark) as stage:
        keys, costs = (
            column.to_numpy()
            for column in most_frequent(model.terms).drop("n").toArrow().columns
        )
        hot_terms = spark.sparkContext.broadcast(_build_cost_index(keys, costs))
        partial_costs = stage(_score_frequent_terms(texts, hot_terms))

        # The key modulo n_shards determines its shard, and hence its pass. Lanes salt each shard to spread its lookups.
        n_shards = _PASSES * max(
            _MIN_SHARDS, math.ceil(model.terms.count() / _TERMS_PER_SHARD / _PASSES)
        )
        (n_lookups,) = partial_costs.agg(2 * F.sum("n_pairs")).first()
        n_lanes = max(1, math.ceil((n_lookups or 0) / n_shards / _LOOKUPS_PER_TASK))
        for pass_no in range(_PASSES):
            terms = _pack_terms(
                model.terms.where(pmod("key", lit(_PASSES)) == pass_no), n_shards
            )
            rare_costs = _join_shards(
                terms, _pack_lookups(texts, hot_terms, n_shards, pass_no), n_lanes
            )
            rare_costs = stage(
                rare_costs.groupBy("doc_id").agg(F.sum("cost").alias("cost"))
            )
            partial_costs = partial_costs.unionByName(
                rare_costs, allowMissingColumns=True
            )

        n_words = greatest(F.sum("n_pairs") - 1, lit(0))
        perplexity = exp(
            model.unknown_cost + try_divide(F.sum("cost") * _LOG_UNIT, F.sum("n_pairs"))
        )
        return materialize(
            partial_costs.groupBy("doc_id").agg(
                *alias_columns(n_words=n_words, perplexity=perplexity)
            )
        )


def _build_cost_index(
    keys: np.ndarray, costs: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return a key index and the matching costs, with a trailing 0 as the default for missing keys."""
    terms = pd.Series(costs, pd.Index(keys), np.int64)
    # Hash collisions are possible with billions of terms.
    if not terms.index.is_unique:
        terms = terms.groupby(level=0).max()
    return terms.index, np.append(terms.to_numpy(), 0)


def _score_frequent_terms(texts: DataFrame, hot_terms: Broadcast) -> DataFrame:
    def score(batches: Batches) -> Batches:
        for batch in batches:
            index, costs = hot_terms.value
            offsets, keys = _term_keys(batch["text"])
            cost = np.diff(lengths_to_offsets(costs[index.get_indexer(keys)])[offsets])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pairs": np.diff(offsets) // 2,
                    "cost": cost,
                }
            )

    return map_batches(texts, score, "doc_id long, n_pairs long, cost long")


def _pack_by_shard(
    keys: np.ndarray, values: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack shard-local keys and delta-encoded values into one row per non-empty shard."""
    local_keys, shards = np.divmod(keys, n_shards)
    sizes = np.bincount(shards)
    codec = IntArrayCodec()
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    if groups := [rows for rows in np.split(order, np.cumsum(sizes)) if len(rows)]:
        yield pa.record_batch(
            {
                "shard": np.flatnonzero(sizes).astype(np.int32),
                "keys": [codec.pack(local_keys[rows]) for rows in groups],
                "values": [
                    codec.pack(np.diff(values[rows], prepend=0)) for rows in groups
                ],
            }
        )


def _pack_terms(terms: DataFrame, n_shards: int) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            ordered = batch.sort_by("cost")
            yield from _pack_by_shard(
                ordered["key"].to_numpy(), ordered["cost"].to_numpy(), n_shards
            )

    return map_batches(terms.select("key", "cost"), pack, _PACKED_SHARD_SCHEMA)


def _pack_lookups(
    texts: DataFrame, hot_terms: Broadcast, n_shards: int, pass_no: int
) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            ordered = batch.sort_by("doc_id")
            offsets, keys = _term_keys(ordered["text"])
            pass_indices = np.flatnonzero(keys % _PASSES == pass_no)
            rare = pass_indices[hot_terms.value[0].get_indexer(keys[pass_indices]) < 0]
            yield from _pack_by_shard(
                keys[rare],
                ordered["doc_id"].to_numpy()[parent_indices(offsets)[rare]],
                n_shards,
            )

    return map_batches(texts, pack, _PACKED_SHARD_SCHEMA)


def _join_shards(terms: DataFrame, lookups: DataFrame, n_lanes: int) -> DataFrame:
    """Hash join streamed lookups against one in-memory term shard at a time, and sum their costs by document."""
    all_lanes = explode(F.sequence(lit(0), lit(n_lanes - 1)))
    terms = terms.select("*", *alias_columns(lane=all_lanes, is_lookup=lit(False)))
    lookups = lookups.select(
        "*",
        *alias_columns(lane=pmod(F.hash("values"), lit(n_lanes)), is_lookup=lit(True)),
    )

    def hash_join(batches: Batches) -> Batches:
        codec = IntArrayCodec()
        current_group = None
        chunks = []
        index = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if (row["shard"], row["lane"]) != current_group:
                current_group = (row["shard"], row["lane"])
                chunks = [np.zeros((2, 0), np.int64)]
                index = None
            keys = codec.unpack(row["keys"])
            values = codec.unpack(row["values"]).cumsum()
            if not row["is_lookup"]:
                chunks.append(np.stack([keys, values]))
                continue
            if index is None:
                (index, costs), chunks = (
                    _build_cost_index(*np.concatenate(chunks, axis=1)),
                    [],
                )
            doc_ids, starts = np.unique(values, return_index=True)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "cost": np.add.reduceat(costs[index.get_indexer(keys)], starts),
                }
            )

    partitioned = (
        terms.union(lookups)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "is_lookup")
    )
    return map_batches(partitioned, hash_join, "doc_id long, cost long")
