"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws in Spark SQL.

Each node represents a range of shards and holds a slot range for each source. Its left child receives
exactly its proportional share of blocks, with per-source counts sampled without replacement. The resulting
source mixture in each shard has the same distribution as a global shuffle, without moving any blocks
(Sanders et al., "Efficient parallel random sampling", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from crm_lake.operators.columns import alias_columns

_LEVELS_PER_SHUFFLE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split (source_no, quota) rows into (shard, source_no, first, n) ranges of `n` slots starting at `first`.

    Each source's slots 0 to quota - 1 are assigned exactly once, and shard totals differ by at most one.
    Each tree node is a single row with one entry per source that contributes blocks to it.
    """
    slot_range = struct(
        "source_no",
        *alias_columns(first=lit(0).cast("long"), n=col("quota").cast("long")),
    )
    root = quotas.agg(
        *alias_columns(slots=sort_array(collect_list(slot_range)), total=F.sum("quota"))
    )
    nodes = root.withColumns(
        {"low": lit(0).cast("long"), "high": lit(n_shards).cast("long")}
    )
    midpoint = expr("(low + high + 1) div 2")
    n_left_blocks, n_node_blocks = (
        expr(f"total * {end} div {n_shards} - total * low div {n_shards}")
        for end in ("middle", "high")
    )
    left_counts = _sample_multivariate_hypergeometric(
        n_node_blocks, n_left_blocks, seed
    )
    children = _children()
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("middle", midpoint).withColumn("to_left", left_counts)
        nodes = nodes.select("total", children).filter("low < high")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(1 << level, nodes.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
    return nodes.select(col("low").alias("shard"), inline("slots"))


def _children() -> Column:
    left_slots = zip_with("slots", "to_left", lambda slots, n: slots.withField("n", n))
    right_slots = zip_with(
        "slots",
        "to_left",
        lambda slots, n: slots.withField("first", slots["first"] + n).withField(
            "n", slots["n"] - n
        ),
    )

    def build_child(low: str, high: str, slots: Column) -> Column:
        return struct(
            *alias_columns(
                low=col(low),
                high=col(high),
                slots=F.filter(slots, lambda x: x["n"] > 0),
            )
        )

    return inline(
        array(
            build_child("low", "middle", left_slots),
            build_child("middle", "high", right_slots),
        )
    )


def _sample_multivariate_hypergeometric(
    population: Column, draws: Column, seed: int
) -> Column:
    """Sample multivariate hypergeometric counts by drawing each source in turn against the remaining sources."""

    def sample_source(acc: Column, slots: Column) -> Column:
        random_key = xxhash64(lit(seed), "low", "high", slots["source_no"])

        def update_state(n: Column) -> Column:
            remaining = alias_columns(
                population=acc["population"] - slots["n"], draws=acc["draws"] - n
            )
            return struct(*remaining, array_append(acc["drawn"], n).alias("drawn"))

        # Bind the sample through a one-element array so it is evaluated once despite being used twice.
        return transform(
            array(
                sample_hypergeometric(
                    acc["population"], slots["n"], acc["draws"], random_key
                )
            ),
            update_state,
        )[0]

    initial_state = struct(
        *alias_columns(
            population=population, draws=draws, drawn=array().cast("array<long>")
        )
    )
    return aggregate("slots", initial_state, sample_source)["drawn"]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, random_key: Column
) -> Column:
    """Sample how many of the population's `successes` appear in `draws` draws, seeded by the hash `random_key`.

    Uses the Gumbel-max trick, which gives an exact sample and needs only the ratios of adjacent
    probabilities. By Hoeffding's bound, the skipped outcomes have a probability below 1e-13.
    """
    mean = draws * (successes / population)
    radius = 4 * sqrt(least(successes, draws))
    min_k = greatest(lit(0), draws + successes - population, floor(mean - radius))
    max_k = least(successes, draws, ceil(mean + radius))

    def build_state(log_odds: Column, best: Column) -> Column:
        return struct(*alias_columns(log_odds=log_odds, best=best))

    def evaluate_outcome(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(random_key, k), 12) + 0.5) / float(
            1 << 52
        )
        candidate = struct(
            *alias_columns(score=acc["log_odds"] - ln(-ln(uniform)), k=k)
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return build_state(
            acc["log_odds"] + ln(pmf_ratio), greatest(acc["best"], candidate)
        )

    initial_state = build_state(
        lit(0.0), struct(*alias_columns(score=lit(float("-inf")), k=min_k))
    )
    return aggregate(sequence(min_k, max_k), initial_state, evaluate_outcome)["best"][
        "k"
    ]
