import random

import pytest
from pyspark.sql.functions import lit

from crm_lake.llm.exact_dedup import find_exact_duplicates, sha256
from crm_lake.llm.queries import exact_duplicates
from tests.llm.support import assert_matches_duckdb, documents, max_by_id
from tests.support import rows


@pytest.mark.parametrize(
    "keep, choose, digest",
    [("largest", max, sha256), ("smallest", min, lambda text: lit(b"always the same"))],
)
def test_groups_match_brute_force_despite_hash_collisions(spark, keep, choose, digest):
    rng = random.Random(1)
    long_text = "long " * 300_000
    texts = ["hot"] * 200 + [f"text {rng.randrange(150)}" for _ in range(400)]
    texts += [
        None,
        None,
        "",
        " ",
        "Hot",
        "é",
        "e\u0301",
        long_text,
        long_text,
        long_text + ".",
    ]
    records = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (-(2**63), "edge"),
        (2**63 - 1, "edge"),
    ]
    records += [records[0], (records[1][0], "a lesser text"), (None, "hot")]

    text_by_id = {doc_id: text or "" for doc_id, text in max_by_id(records).items()}
    groups = {
        doc_id: [other_id for other_id in text_by_id if text_by_id[other_id] == text]
        for doc_id, text in text_by_id.items()
    }
    result_df = find_exact_duplicates(
        documents(spark, records).repartition(19), keep, digest
    )
    assert rows(result_df.drop("digest")) == sorted(
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for doc_id, ids in groups.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_groups_match_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_duckdb(spark, exact_duplicates, sample_dir)
