import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from crm_lake.llm.queries import WORD_TOKENIZER
from crm_lake.llm.word_encoder import tokenizer_file
from tests.llm.support import documents, generate_words
from tests.support import frame, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Insults that are made up for these tests.
INSULTS = ["grelsnit", "vorplash", "zwistler"]
TOXIC_IDS = set(range(0, 200, 5))


def write_corpus(spark, data_dir, texts: list[tuple]) -> str:
    records = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    docs_df = documents(spark, records, SCHEMA).withColumn(
        "odd.name", create_map(lit("k"), lit(1))
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id, _ in texts[:150]]
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(1)
    clean_docs = [generate_words(rng, rng.randint(60, 140), 2000) for _ in range(200)]
    records = [
        (doc_id, " ".join(words + rng.sample(INSULTS, 2) * (doc_id in TOXIC_IDS)))
        for doc_id, words in enumerate(clean_docs)
    ]
    duplicates = [
        (200, records[1][1]),
        (201, records[2][1] + " more"),
        records[3],
        (None, records[4][1]),
    ]
    return [
        *records,
        *duplicates,
        (202, None),
        (203, ""),
        (204, " ".join(generate_words(rng, 20_000, 2000))),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, texts):
    data_dir = write_corpus(spark, tmp_path, texts)
    id_counts = {}
    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_df.schema
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts[name] = Counter(doc_id for doc_id, in rows(docs_df, "doc_id"))

    assert Counter(doc_id for doc_id, _ in texts) - id_counts["toxicity"] == Counter(
        TOXIC_IDS
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [1, 3, None, 202]
    )
    assert id_counts["exact_dedup"] - id_counts["jaccard_join"] == Counter([201])
    assert (
        set(id_counts["mixing"]) <= set(id_counts["jaccard_join"]) - {203}
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["bpe"] == id_counts["mixing"]
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    text_by_id = dict(texts)
    assert all(
        ids == tokenizer.encode(text_by_id[doc_id], add_special_tokens=False).ids
        for doc_id, ids in rows(docs_df, "doc_id", "ids")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
