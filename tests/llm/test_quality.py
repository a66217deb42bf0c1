import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from crm_lake.llm import kneser_ney
from crm_lake.llm.frames import BROADCAST_ROWS_SETTING
from crm_lake.llm.kneser_ney import compute_perplexities, train_language_model
from crm_lake.llm.quality import classify_quality
from crm_lake.llm.queries import document_quality
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    area_under_curve,
    documents,
    split_words,
)
from tests.support import rows, settings

SCHEMA = "doc_id long, lang string, text string"


class ReferenceKneserNeyModel:
    """Reference interpolated modified Kneser-Ney bigram model, using dictionaries keyed by unhashed words."""

    def __init__(self, texts: list[str]):
        bigram_counts = Counter(bigram for text in texts for bigram in self.pairs(text))
        self.followers = defaultdict(dict)
        for (context, word), count in bigram_counts.items():
            self.followers[context][word] = count
        self.contexts = Counter(word for _, word in bigram_counts)
        self.pair_discounts, self.word_discounts = self.discounts(
            bigram_counts
        ), self.discounts(self.contexts)

    @staticmethod
    def pairs(text: str) -> list[tuple[str, str]]:
        words = split_words(text)
        return list(zip(["", *words], [*words, ""])) if words else []

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        return [
            0,
            *(
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ),
        ]

    @staticmethod
    def interpolated(
        counts: dict, word: int, discounts: list[float], lower_order_prob: float
    ) -> float:
        if not counts:
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        word_count = counts.get(word, 0)
        return (
            word_count
            - discounts[min(word_count, 3)]
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float:
        log_likelihood = 0.0
        bigram_counts = Counter(self.pairs(text))
        for (context, word), count in bigram_counts.items():
            unigram_prob = self.interpolated(
                self.contexts, word, self.word_discounts, 1 / (len(self.contexts) + 1)
            )
            log_likelihood += count * math.log(
                self.interpolated(
                    self.followers[context], word, self.pair_discounts, unigram_prob
                )
            )
        return math.exp(-log_likelihood / bigram_counts.total())


def generate_zipf_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(400 ** rng.random())}" for _ in range(n_words))


def test_perplexities_and_thresholds_match_reference(spark, monkeypatch):
    rng = random.Random(1)
    train_texts = [generate_zipf_text(rng, 40) for _ in range(60)] + [None, ""]
    texts = [
        train_texts[0],
        train_texts[0],
        "never seen",
        generate_zipf_text(rng, 30_000),
        *(generate_zipf_text(rng, 20) for _ in range(56)),
    ]
    records = [
        (3 * i - 50, ["en", "de", None][i % 3], text) for i, text in enumerate(texts)
    ]
    empty_docs = [(900, "en", None), (901, "fr", " \n")]
    monkeypatch.setattr(kneser_ney, "_LOOKUPS_PER_TASK", 400)
    with settings(spark, {BROADCAST_ROWS_SETTING: "50"}):
        model = train_language_model(documents(spark, list(enumerate(train_texts))))
        docs_df = documents(
            spark, [*records, *empty_docs, records[4], (None, "en", "no id")], SCHEMA
        )
        *actual, null_row, blank_row = rows(
            classify_quality(docs_df, model, keep_share=0.75)
        )

    reference_model = ReferenceKneserNeyModel(train_texts)
    assert [row[:4] for row in actual] == [
        (
            doc_id,
            lang,
            len(split_words(text)),
            pytest.approx(reference_model.perplexity(text), rel=1e-5),
        )
        for doc_id, lang, text in records
    ]
    for _, lang, _, perplexity, threshold, is_kept in actual:
        quantile = sorted(row[3] for row in actual if row[1] == lang)[14]
        assert quantile <= threshold <= 1.0011 * quantile and is_kept == (
            perplexity <= threshold
        )
    assert (null_row[2], null_row[3], null_row[5]) == (
        0,
        None,
        False,
    ) and blank_row == (901, "fr", 0, None, None, False)


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "joined"]
)
def test_unseen_word_is_scored_as_unknown_despite_short_hash_collision(spark, chosen):
    # Find two synthetic words whose 20-bit hashes collide.
    word_by_short_hash = {}
    for colliding_word in (f"x{n}" for n in range(1 << 20)):
        if (
            known_word := word_by_short_hash.setdefault(
                xxhash.xxh3_64_intdigest(colliding_word.encode()) % (2**20 - 1),
                colliding_word,
            )
        ) != colliding_word:
            break
    rng = random.Random(1)
    train_texts = [generate_zipf_text(rng, 40) for _ in range(60)] + [
        f"w1 {known_word} w2"
    ] * 20
    texts = [f"w1 {word} w2" for word in (known_word, colliding_word, "unseen")]
    with settings(spark, chosen):
        model = train_language_model(documents(spark, list(enumerate(train_texts))))
        perplexities = [
            row[2]
            for row in rows(
                compute_perplexities(documents(spark, list(enumerate(texts))), model)
            )
        ]
    assert perplexities[0] < perplexities[1] == perplexities[2]
    assert perplexities == pytest.approx(
        [ReferenceKneserNeyModel(train_texts).perplexity(text) for text in texts],
        rel=1e-5,
    )


def test_cost_index_lookup_handles_hash_collisions():
    index, costs = kneser_ney._build_cost_index(
        np.array([7, -3, 7]), np.array([-5, -2, -1])
    )
    assert costs[index.get_indexer([-3, 7, 8])].tolist() == [-2, -1, 0]


def test_empty_training_corpus_produces_uniform_model(spark):
    model = train_language_model(documents(spark, []))
    ((perplexity, is_kept),) = rows(
        classify_quality(documents(spark, [(1, "en", "a b")], SCHEMA), model),
        "perplexity",
        "kept",
    )
    # The vocabulary contains only the unknown-word entry.
    assert perplexity == pytest.approx(1, rel=1e-5) and is_kept
    assert classify_quality(documents(spark, [], SCHEMA), model).isEmpty()


def test_perplexity_separates_high_and_low_quality_held_out_documents(
    spark, large_sample_dir
):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    scored_df = (
        document_quality(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    results = rows(scored_df, "perplexity", "threshold", "quality", "kept")
    high_quality_predictions = [is_kept for *_, quality, is_kept in results if quality]
    assert sum(high_quality_predictions) >= 0.93 * len(high_quality_predictions)
    low_quality_predictions = [
        is_kept for *_, quality, is_kept in results if not quality
    ]
    assert low_quality_predictions.count(False) >= 0.8 * len(low_quality_predictions)
    assert (
        area_under_curve(
            [
                (perplexity / threshold, 1 - quality)
                for perplexity, threshold, quality, _ in results
            ]
        )
        >= 0.85
    )
