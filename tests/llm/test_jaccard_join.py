import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crm_lake.llm.divide_skip import InvertedIndex
from crm_lake.llm.jaccard_join import find_similar_documents
from crm_lake.llm.queries import near_duplicate_documents
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_duckdb,
    documents,
    max_by_id,
    reference_connected_components,
    lower_case,
    generate_words,
    split_words,
)
from tests.support import rows, settings


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(lower_case(text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)

    def mutate_words(words: list[str], n_changes: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_changes)
        return [
            generate_words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(words)
        ]

    base_doc, shared_prefix, long_doc, window_source = (
        generate_words(rng, size) for size in (150, 120, 30_000, 400)
    )
    boundary_doc = generate_words(rng, 23)
    word_lists = [
        *(mutate_words(base_doc, rng.randint(0, 4)) for _ in range(70)),
        *(shared_prefix + generate_words(rng, rng.randint(2, 30)) for _ in range(30)),
        *(window_source[start : start + 100] for start in range(0, 300, 6)),
        *(generate_words(rng, rng.randint(1, 60), n_different=3) for _ in range(40)),
        *(
            long_doc,
            mutate_words(long_doc, 50),
            boundary_doc,
            boundary_doc[:20],
            boundary_doc[4:],
        ),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "a b",
        "A\tB",
        "b a",
        "x x x x x x",
        "x x x x",
    ]
    texts = [" ".join(words) for words in word_lists] + edge_cases
    records = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    return [*records, records[0], (records[1][0], ""), (None, texts[2])]


def brute_force_jaccard_matches(
    corpus: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size)
        for doc_id, text in max_by_id(corpus).items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = reference_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def test_divide_skip_finds_all_sets_meeting_min_overlap():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 200)) % 90) for _ in range(120)]
    index = InvertedIndex(sets)
    for query in [*sets[:25], np.array([1, 2, 1000]), np.array([-5])]:
        overlaps = {
            set_id: len(np.intersect1d(query, candidate))
            for set_id, candidate in enumerate(sets)
        }
        for min_overlap in {1, 2, len(query) // 2 + 1, len(query)}:
            assert dict(zip(*index.search(query, min_overlap))) == {
                k: n for k, n in overlaps.items() if n >= min_overlap
            }


def test_components_match_brute_force_when_groups_span_many_blocks(spark, corpus):
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = rows(
            find_similar_documents(documents(spark, corpus), 4, 85, block_size=6)
        )
    assert actual == [row[:3] for row in brute_force_jaccard_matches(corpus, 4, 85)]


def test_link_counts_match_brute_force(spark, corpus):
    result_df = find_similar_documents(
        documents(spark, corpus), count_links=True, block_size=16
    )
    assert rows(result_df) == brute_force_jaccard_matches(corpus, 5, 80)


def test_components_match_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_duckdb(spark, near_duplicate_documents, sample_dir)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).isEmpty()
