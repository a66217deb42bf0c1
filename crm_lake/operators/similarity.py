"""Exact similarity join of texts by trigram Jaccard similarity, within each tenant.

Prefix filtering avoids a cross join. Each text's trigrams are sorted by ascending frequency in the
tenant. Two texts can only meet the threshold if their prefixes share two trigrams (see Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012). Only texts that share such a signature become
candidate pairs, which are then verified against their full trigram sets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crm_lake.operators.columns import with_pushdown_barrier, alias_columns
from crm_lake.operators.skew import skew_safe_join
from crm_lake.sources.scratch import materialize

# Texts with more trigrams than this use single-trigram signatures, as pairs would be too numerous.
LONG_TEXT_THRESHOLD = 64
TILE_ROWS = 500
_EPSILON = 1e-9


def self_join_pairs(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    """Self-join on `keys`, returning structs `a` and `b` of `id` and `extra_cols` with a.id < b.id.

    One side is salted into tiles of bounded size, and the other is replicated to every tile of its
    group. This spreads a skewed key across the cluster without missing any pairs.
    """
    group_counts = df.groupBy(*keys).count().filter("count > 1")
    with_counts = skew_safe_join(df, group_counts, keys, "inner").withColumn(
        "tiles", ceil(col("count") / TILE_ROWS)
    )
    record = struct("id", *extra_cols)
    n_tiles = col("tiles")
    salted = with_counts.select(
        *keys, *alias_columns(tile=pmod(xxhash64("id"), n_tiles), a=record)
    )
    replicated = with_counts.select(
        *keys, *alias_columns(tile=explode(sequence(lit(0), n_tiles - 1)), b=record)
    )
    return salted.join(replicated, [*keys, "tile"]).filter("a.id < b.id").drop("tile")


def trigrams(text: Column | str) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of `texts` (tenant_id, id, text) whose `similarity` is at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1; got {threshold}")
    trigram_sets = materialize(_rank_trigrams_by_frequency(texts))
    matches = self_join_pairs(
        _build_signatures(trigram_sets, threshold),
        ["tenant_id", "signature"],
        "size",
        "reach",
    )
    min_overlap = (col("a.size") + col("b.size")) * threshold / (
        1 + threshold
    ) - _EPSILON
    candidates = matches.filter(least("a.reach", "b.reach") >= min_overlap)
    pairs = candidates.select(
        "tenant_id", *alias_columns(a=col("a.id"), b=col("b.id"))
    ).distinct()
    for side in "ab":
        grams = trigram_sets.select("tenant_id", "id", "grams").toDF(
            "tenant_id", side, f"grams_{side}"
        )
        pairs = pairs.join(grams, ["tenant_id", side])
    pairs = with_pushdown_barrier(
        pairs, shared=F.size(array_intersect("grams_a", "grams_b"))
    )
    similarity = col("shared") / (F.size("grams_a") + F.size("grams_b") - col("shared"))
    scored = pairs.select("tenant_id", "a", "b", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)


def _rank_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text's `grams`, rarest first, and `n_own`, the number unique to it within the tenant."""
    grams = texts.select("tenant_id", "id", explode(trigrams("text")).alias("gram"))
    with_counts = skew_safe_join(
        grams, grams.groupBy("tenant_id", "gram").count(), ["tenant_id", "gram"]
    )
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
    return with_counts.groupBy("tenant_id", "id").agg(
        *alias_columns(
            grams=sorted_grams, n_own=count_if(col("count") == 1).cast("int")
        )
    )


def _build_signatures(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Build each text's prefix signatures. `reach` is the maximum overlap if that signature is the first match."""
    size = col("size")
    first = col("first")
    second = col("second")
    min_overlap = ceil(size * threshold - _EPSILON).cast("int")
    prefix_end = size - min_overlap
    prefixes = trigram_sets.withColumn("size", F.size("grams")).filter(
        col("n_own") <= prefix_end
    )
    prefixes = prefixes.withColumn("first", explode(sequence("n_own", prefix_end)))

    # A single-trigram signature is encoded as the trigram paired with itself. It is needed for texts
    # that could match on one shared trigram, long texts, and texts that could match a long one.
    needs_single = (min_overlap < 2) | (
        size > LONG_TEXT_THRESHOLD * threshold - _EPSILON
    )
    min_second = when(needs_single, first).otherwise(first + 1)
    max_second = when(
        size <= LONG_TEXT_THRESHOLD, least(prefix_end + 1, size - 1)
    ).otherwise(first)
    pairs = prefixes.filter(min_second <= max_second).withColumn(
        "second", explode(sequence(min_second, max_second))
    )
    signature = xxhash64(get("grams", first), get("grams", second))
    max_overlap = size - second + (second > first).cast("int")
    return pairs.select(
        "tenant_id", "id", size, *alias_columns(signature=signature, reach=max_overlap)
    )
