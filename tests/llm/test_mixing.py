import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from crm_lake.llm.mixing import cyclic_weights, mix_sources, apply_mixture
from crm_lake.llm.queries import source_mix
from crm_lake.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.support import documents, split_words
from tests.support import frame, rows

SCHEMA = "doc_id long, source string, text string"


def compute_reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "B", "c", "é", "z", None], [40, 2, 10, 10, 20, 8], k=900
    )
    records = [
        (doc_id, source, "word\t" * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *records,
        (900, "a", None),
        (901, "blank", " "),
        (902, "z", "word " * 20_000),
    ]


def build_mixture(spark, records: list[tuple], n_partitions: int):
    docs_df = documents(spark, records, SCHEMA).repartition(n_partitions)
    return mix_sources(
        docs_df,
        cyclic_weights(docs_df, (3, 1, 2)),
        volume=1.5,
        shard_words=6000,
        block_words=100,
    )


@pytest.fixture(scope="module")
def mixture(spark, corpus):
    return build_mixture(spark, corpus, 3)


def test_hypergeometric_samples_match_expected_distribution(spark):
    n_draws = 20_000
    params = [lit(value).cast("long") for value in (30, 12, 20)]
    observed = dict(
        rows(
            spark.range(n_draws)
            .groupBy(sample_hypergeometric(*params, xxhash64("id")).alias("k"))
            .count()
        )
    )
    assert set(observed) <= set(range(2, 13))
    for k in range(2, 13):
        expected = (
            n_draws * math.comb(12, k) * math.comb(18, 20 - k) / math.comb(30, 20)
        )
        assert abs(observed.get(k, 0) - expected) <= 4 * math.sqrt(expected) + 2


def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = {1: 7000, 2: 1, 3: 2500, 4: 33}
    allocations = rows(
        split_quotas(
            frame(spark, "source_no int, quota long", list(quotas.items())), 70, seed=0
        )
    )
    slots_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, first_slot, n in allocations:
        slots_by_source[source] += range(first_slot, first_slot + n)
        shard_sizes[shard] += n
    assert slots_by_source == {
        source: list(range(quota)) for source, quota in quotas.items()
    }
    assert (
        sorted(shard_sizes) == list(range(70))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    first_source_counts = [n for _, source, _, n in allocations if source == 1]
    assert 3 < math.sqrt(sum((n - 100) ** 2 for n in first_source_counts) / 70) < 7


def test_sources_reach_redistributed_targets(corpus, mixture):
    sizes = Counter()
    for _, source, text in corpus:
        sizes[source] += len(split_words(text))
    weights = dict(zip(["B", "a", "blank", "c", "z", "é", None], [3, 1, 2] * 3))
    targets = compute_reference_targets(sizes, weights, 1.5, 2)
    draw_counts = Counter(row[0] for row in rows(mixture.draws, "doc_id"))
    assert rows(mixture.documents) == [
        (
            doc_id,
            source,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        for doc_id, source, text in corpus
    ]
    for source in set(sizes) - {"blank"}:
        doc_sizes = {
            doc_id: len(split_words(text))
            for doc_id, doc_source, text in corpus
            if doc_source == source and split_words(text)
        }
        assert (
            abs(
                sum(size * draw_counts[doc_id] for doc_id, size in doc_sizes.items())
                - targets[source]
            )
            <= max(doc_sizes.values()) / 2
        )
        assert {draw_counts[doc_id] for doc_id in doc_sizes} <= {
            math.floor(targets[source] / sizes[source]),
            math.ceil(targets[source] / sizes[source]),
        }
    assert max(draw_counts.values()) == 2 and draw_counts[900] == draw_counts[901] == 0


def test_mixture_is_independent_of_row_order_partitioning_and_duplicates(
    spark, corpus, mixture
):
    rebuilt = build_mixture(
        spark, [(None, "a", "no id"), *reversed(corpus), *corpus[:5]], 7
    )
    assert rows(rebuilt.draws) == rows(mixture.draws)


def test_shards_contain_sampled_documents_in_shuffled_order(spark, corpus, mixture):
    docs_df = documents(spark, corpus, SCHEMA)
    draws = rows(mixture.draws)
    mixed_df = apply_mixture(docs_df, mixture)
    id_sequence = " ".join(
        ["", *map(str, mixed_df.toArrow()["doc_id"].to_pylist()), ""]
    )
    assert (
        mixed_df.columns == docs_df.columns
        and len(id_sequence.split()) == len(draws)
        and draws[-1][0] > 8
    )
    for shard in {row[0] for row in draws}:
        ids = [doc_id for doc_shard, _, doc_id, _ in draws if doc_shard == shard]
        assert (
            f" {' '.join(map(str, ids))} " in id_sequence
            and ids != sorted(ids)
            and len({corpus[doc_id][1] for doc_id in ids}) > 3
        )


def test_unweighted_sources_are_not_sampled_and_empty_input_returns_empty_mixture(
    spark,
):
    docs_df = documents(spark, [(1, "a", "x y"), (2, "b", "x"), (3, "c", "x")], SCHEMA)
    weights_df = frame(
        spark,
        "source string, weight double",
        [("a", 0.1), ("b", None), ("absent", 5.0)],
    )
    capped = mix_sources(docs_df, weights_df, volume=10)
    assert rows(capped.documents, "target") == [(0,), (0,), (4,)] and rows(
        capped.draws, "doc_id"
    ) == [(1,), (1,)]
    empty_mixture = mix_sources(docs_df.limit(0), weights_df)
    assert empty_mixture.documents.isEmpty() and empty_mixture.draws.isEmpty()


def test_source_totals_approximate_targets_on_sample_data(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    totals = rows(mix_df.groupBy("source", "target").agg(F.sum("taken"), F.sum("size")))
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words, _ in totals
    )
    assert sum(row[1] for row in totals) == pytest.approx(
        1.5 * sum(row[3] for row in totals)
    )
