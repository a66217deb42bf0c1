import math

import numpy as np
import pytest

from crm_lake.llm.cap_filters import CapFilters, ProductCode, l2_normalize
from crm_lake.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    documents,
    reference_connected_components,
)
from tests.support import rows, settings

SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_full_scan():
    rng = np.random.default_rng(1)
    code = ProductCode.draw(rng, 16, 6)
    vectors = l2_normalize(rng.standard_normal((200, 16)))
    directions = np.array(
        [
            np.concatenate(code.subcodes[range(4), indices])
            for indices in np.ndindex(6, 6, 6, 6)
        ]
    )
    expected = set(zip(*np.nonzero(vectors @ code.rotation @ directions.T >= 0.6)))
    assert expected and set(zip(*code.list_decode(vectors, 0.6))) == expected


@pytest.mark.parametrize("n_filters", [10**5, 10**9])
def test_filters_meet_target_recall_at_similarity_threshold(n_filters):
    rng = np.random.default_rng(2)
    filters = CapFilters.tuned(64, n_filters, 0.95, 0.99, seed=0)
    vectors = l2_normalize(rng.standard_normal((500, 64)))
    near = rotate_vectors(rng, vectors, 0.95)
    far = rotate_vectors(rng, vectors, 0.2)
    base_hits, near_hits, far_hits = (
        set(zip(*filters.passed(batch))) for batch in (vectors, near, far)
    )
    assert len({row for row, _ in base_hits & near_hits}) >= 0.97 * 500
    assert len({row for row, _ in base_hits & far_hits}) <= 0.05 * 500


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((120, 48)))
    cluster = rotate_vectors(rng, np.tile(base_vectors[0], (40, 1)), 0.995)
    chain = [base_vectors[1]]
    for _ in range(6):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    below_threshold = rotate_vectors(rng, base_vectors[2:20], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            chain[1:],
            below_threshold,
            [base_vectors[30]] * 5,
            [7 * base_vectors[31]],
        ]
    ).astype(np.float32)
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 48,
        [0.0] * 48,
        [1.0, None],
        [1.0, None],
        [math.nan] * 48,
        [-math.inf, 1.0],
    ]
    low_dim_vectors = [[1.0, 2.0], [1.0, 2.0, 0.0]]
    singletons = list(enumerate(invalid_vectors + low_dim_vectors, 1000))
    records = [
        *zip(ids, vectors.tolist()),
        *singletons,
        (ids[30], vectors[30].tolist()),
        (None, vectors[31].tolist()),
    ]

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = rows(
            find_near_duplicate_vectors(documents(spark, records, SCHEMA), block_size=8)
        )
    assert actual == sorted(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicate_vectors(documents(spark, [], SCHEMA))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
