"""Test connected components, path traversal and similarity joins against brute force, with and without skew."""

from itertools import combinations
from random import Random

import pytest

from crm_lake.operators import similarity
from crm_lake.operators.components import connected_groups
from crm_lake.operators.paths import walk_paths
from crm_lake.operators.skew import GROUP_LIMIT_SETTING
from tests.support import frame, rows, settings


@pytest.fixture(params=["100000", "8"], ids=["in_tasks", "across_the_cluster"])
def either_way(request, spark):
    with settings(spark, {GROUP_LIMIT_SETTING: request.param}):
        yield


def compute_reference_components(edges: list[tuple]) -> list[tuple]:
    components = {}
    for tenant, a, b in edges:
        if a != b:
            members = components.get((tenant, a), {a}) | components.get(
                (tenant, b), {b}
            )
            components |= {(tenant, member): members for member in members}
    return sorted(
        (*node, min(members), len(members)) for node, members in components.items()
    )


def test_connected_components_span_long_chains_within_each_tenant(spark, either_way):
    rng = Random(5)
    edges = [("chain", str(i), str(i + 1)) for i in range(150)]
    edges += [("star", "hub", str(i)) for i in range(40)] + [("star", "alone", "alone")]
    edges += [
        ("sparse", str(rng.randrange(120)), str(rng.randrange(120))) for _ in range(70)
    ]
    edges += [("odd", "", "é"), ("odd", "😀", "～"), ("odd", "～", "😀")]
    components_df = connected_groups(
        frame(spark, "tenant_id string, a string, b string", edges)
    )
    assert rows(
        components_df, "tenant_id", "node", "group_id", "group_size"
    ) == compute_reference_components(edges)


def test_path_traversal_stops_at_terminal_node_or_cycle(spark, either_way):
    nodes = Random(7).sample(range(70), 70)
    paths = {"long": nodes[:50], "loop": nodes[:21], "single": [3]}
    successors = {
        "long": {nodes[60]: nodes[0]},
        "loop": {nodes[20]: nodes[4]},
        "single": {},
        "no start": {1: 2},
    }
    for key, path in paths.items():
        successors[key] = dict(zip(path, [*path[1:], None])) | successors[key]
    edges = [
        (key, node, successor, key in paths and node == paths[key][0])
        for key, successor_by_node in successors.items()
        for node, successor in successor_by_node.items()
    ]
    paths_df = walk_paths(
        frame(spark, "key string, node long, successor long, is_start boolean", edges),
        ["key"],
    )
    expected = sorted(
        (key, distance, node)
        for key, path in paths.items()
        for distance, node in enumerate(path)
    )
    assert rows(paths_df, "key", "distance", "node") == expected


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text))
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


def jaccard_similarity(a: str, b: str) -> float:
    trigrams_a, trigrams_b = (
        {text[start : start + 3] for start in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    rng = Random(11)
    base_names = [
        "".join(rng.choices("abcdefg ", k=length))
        for length in (5, 6, 9, 14, 20, 50, 70, 80, 200)
    ]
    names = sorted(
        {add_typos(rng, base_name) for base_name in base_names for _ in range(12)}
        | {"aaa", "aaaa", "abab", "baba"}
    )
    input_rows = [
        (tenant, f"{n:03}", name)
        for tenant in "st"
        for n, name in enumerate(names)
        if len(name) >= 3
    ]
    expected = [
        (tenant_a, id_a, id_b, jaccard_similarity(name_a, name_b))
        for (tenant_a, id_a, name_a), (tenant_b, id_b, name_b) in combinations(
            input_rows, 2
        )
        if tenant_a == tenant_b and jaccard_similarity(name_a, name_b) >= threshold
    ]
    pairs_df = similarity.find_similar_pairs(
        frame(spark, "tenant_id string, id string, text string", input_rows), threshold
    )
    assert expected and rows(pairs_df) == expected
