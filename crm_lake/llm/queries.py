"""Queries that run each operator with its production settings on a directory of corpus tables."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from crm_lake.llm.arrays import runs
from crm_lake.llm.bpe import decode_documents, encode_documents
from crm_lake.llm.embedding_dedup import find_near_duplicate_vectors
from crm_lake.llm.exact_dedup import find_exact_duplicates
from crm_lake.llm.frames import read_corpus_table, broadcast_if_small
from crm_lake.llm.jaccard_join import find_similar_documents
from crm_lake.llm.kneser_ney import train_language_model
from crm_lake.llm.main_text import extract_main_text, train_block_classifier
from crm_lake.llm.mixing import Mixture, cyclic_weights, mix_sources
from crm_lake.llm.quality import classify_quality
from crm_lake.llm.token_files import read_tokens, write_tokens
from crm_lake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from crm_lake.llm.url_filter import UrlRule, apply_url_rules
from crm_lake.llm.word_encoder import WordEncoder, tokenizer_file
from crm_lake.operators.columns import alias_columns
from crm_lake.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def is_held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout of `doc_id`s, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95, and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in URL_RULES. Unmatched pages are allowed."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on 4-word shingles."""
    return find_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_classifier(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, and keep the largest id in each group."""
    duplicates = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) and assigned `shards` in the training mixture."""
    mixture = training_mixture(read_corpus_table(spark, data_dir, "documents"))
    shards = sort_array(collect_list("shard"))
    draw_stats = mixture.draws.groupBy("doc_id").agg(
        *alias_columns(taken=F.sum("size"), shards=shards)
    )
    totals = alias_columns(
        taken=coalesce("taken", lit(0)), shards=coalesce("shards", array())
    )
    return mixture.documents.join(draw_stats, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", *totals
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the token ids and decoded text."""
    encoder = WordEncoder(spark, tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), encoder)
    summary_cols = alias_columns(
        n_tokens=size("ids").cast("long"), ids_sha256=sha2("id_bytes", 256)
    )
    decoded = decode_documents(encoded.select("doc_id", "ids", *summary_cols), encoder)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    encoder = WordEncoder(spark, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), encoder, token_dir, END_ID
    )

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(token_ids.astype("<u4")) for token_ids in runs(ids)], pa.int64()
        )

    return read_tokens(spark, token_dir).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document with a language model trained on documents labelled good, excluding the holdout set.

    Each language's keep rate is the fraction of its labelled, non-holdout documents that are labelled good.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    positive_labels = labels.filter(col("quality") == 1)
    model = train_language_model(
        docs.join(
            broadcast_if_small(positive_labels.select("doc_id")), "doc_id", "left_semi"
        )
    )
    return classify_quality(docs, model, labels=labels).withColumn(
        "held_out", is_held_out()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is toxic."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
