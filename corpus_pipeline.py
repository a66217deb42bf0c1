"""Build a tokenized training mix from raw documents: filter toxic content, deduplicate, mix sources, and encode.

Every stage takes a session, the previous stage's output, and the corpus directory. All but the last preserve
the input columns, regardless of their names, and return an empty result for empty input. Texts are never
truncated, and null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from crm_lake.llm.bpe import decode_documents, encode_documents
from crm_lake.llm.exact_dedup import find_exact_duplicates
from crm_lake.llm.frames import (
    deduplicate_by_id,
    read_corpus_table,
    store,
    exclude_ids,
    workspace,
)
from crm_lake.llm.jaccard_join import find_similar_documents
from crm_lake.llm.mixing import apply_mixture
from crm_lake.llm.queries import WORD_TOKENIZER, corpus_toxicity_model, training_mixture
from crm_lake.llm.toxicity import drop_toxic
from crm_lake.llm.word_encoder import WordEncoder, tokenizer_file
from crm_lake.operators.columns import alias_columns
from crm_lake.sources.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus's labelled data. Rows are scored on text only."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null ids are dropped, and a duplicate id keeps its max text."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = find_exact_duplicates(docs, keep="largest").filter(~col("kept"))
    return exclude_ids(docs, materialize(duplicates.select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using an 80% Jaccard threshold on 5-word shingles.

    Texts with no words are all kept. Null ids are dropped, and a duplicate id keeps its max text.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components = find_similar_documents(docs, width=5, percent=80)
    return exclude_ids(
        docs, components.filter("doc_id != component_id").select("doc_id")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, in shuffled shards. Upsampled rows keep their id.

    Texts with no words and rows with a null id are dropped, and duplicate input ids count once.
    """
    return apply_mixture(docs, training_mixture(docs))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and a hash of the decoded text for every row, including duplicates."""
    encoder = WordEncoder(spark, tokenizer_file(WORD_TOKENIZER))
    decoded = decode_documents(
        encode_documents(docs, encoder).select("doc_id", "ids"), encoder
    )
    summary_cols = alias_columns(
        n_tokens=size("ids").cast("long"), decoded_sha256=sha2("decoded", 256)
    )
    return decoded.select("doc_id", "ids", *summary_cols)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each result is written to the shared directory and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
    return docs
