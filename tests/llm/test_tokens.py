"""Tests for BPE over distinct words and for token files, compared with the tokenizers library on full texts."""

import hashlib
import json
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crm_lake.llm.bpe import decode_documents, encode_documents
from crm_lake.llm.frames import BROADCAST_ROWS_SETTING
from crm_lake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    token_file_index,
)
from crm_lake.llm.token_files import FileLayout, read_tokens, write_tokens
from crm_lake.llm.word_encoder import WordEncoder, tokenizer_file
from tests.llm.support import documents, generate_words
from tests.support import frame, parquet_files, rows, settings

# Synthetic fragments covering tokenizer edge cases: whitespace variants, accents, clitics and special tokens.
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u205f",
        "\u3000",
    ),
    *(
        "the",
        "Word",
        "'s",
        "'",
        "LL",
        "42",
        ".",
        "?!",
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "слово",
        "語",
        "😀",
        "\0",
        "\x7f",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "à", "Ġ"),
]


def generate_random_texts(n_texts: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(n_texts)
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    long_text = " ".join(generate_words(random.Random(2), 120_000, n_different=5000))
    doc_rows = list(
        enumerate([long_text, *generate_random_texts(300), None, "", "x" * 20_000])
    )
    return [
        *doc_rows,
        doc_rows[5],
        (6, "another text under a used id"),
        (None, "no id"),
        (None, None),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = WordEncoder(spark, tokenizer_file(name))
    tokenizer = load_reference_tokenizer(name)
    texts = [*generate_random_texts(4000), None]
    for batch in (pa.array(texts)[:2000], pa.array(texts)[1000:], pa.array([None, ""])):
        assert encoder.encode_texts(batch).to_pylist() == [
            encode_text(tokenizer, text) for text in batch.to_pylist()
        ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(spark, str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    "name, n_frequent", [(WORD_TOKENIZER, 2000), (BYTE_TOKENIZER, 0)]
)
def test_document_round_trip_matches_reference_tokenizer(
    spark, corpus, name, n_frequent
):
    encoder = WordEncoder(spark, tokenizer_file(name))
    tokenizer = load_reference_tokenizer(name)
    with settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: str(n_frequent),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        decoded_df = decode_documents(
            encode_documents(documents(spark, corpus), encoder), encoder
        )
        actual = rows(decoded_df, "doc_id", "ids", "id_bytes", "decoded")
    encoded = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in corpus]
    expected = [
        (
            doc_id,
            ids,
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_skips_invalid_token_ids(spark):
    encoder = WordEncoder(spark, tokenizer_file(BYTE_TOKENIZER))
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    hello_ids, (partial_emoji_id, _) = encode_text(tokenizer, "hello"), encode_text(
        tokenizer, "😀"
    )
    token_rows = [
        (1, None, "old"),
        (2, [], "old"),
        (3, [None, *hello_ids, 10**6, -1], "old"),
        (4, [partial_emoji_id], None),
    ]
    decoded_df = decode_documents(
        documents(spark, token_rows, "head long, tokens array<int>, decoded string")
        .drop("ids")
        .withColumnRenamed("tokens", "ids"),
        encoder,
    )
    assert rows(decoded_df, "head", "decoded", "id") == [
        (i, text, "extra") for i, text in enumerate(["", "", "hello", "\ufffd"], 1)
    ]
    assert decode_documents(
        encode_documents(documents(spark, []), encoder), encoder
    ).isEmpty()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_rows_in_order_with_configured_layout(
    spark, tmp_path, corpus, encoding, stored_as
):
    encoder = WordEncoder(spark, tokenizer_file(BYTE_TOKENIZER))
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    layout = FileLayout(encoding, row_group_bytes=50_000, page_bytes=2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            documents(spark, corpus), encoder, str(tmp_path), end_id=7, layout=layout
        )

    sorted_docs = sorted(
        corpus, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    sequences = [[*encode_text(tokenizer, text), 7] for _, text in sorted_docs]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (offset, row[0], len(ids), ids)
        for row, offset, ids in zip(sorted_docs, offsets, sequences)
    ]
    assert (
        rows(read_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids")
        == expected
    )

    files = parquet_files(tmp_path / "tokens")
    assert (
        len(files) > 4
        and [ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()]
        == sequences
    )
    footers = [pq.read_metadata(file) for file in files]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(files) and any(
        stored_as in group.column(4).encodings for group in row_groups
    )
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_index_read_prunes_token_column_and_pushes_down_filters(
    spark, tmp_path, capsys
):
    encoder = WordEncoder(spark, tokenizer_file(BYTE_TOKENIZER))
    write_tokens(
        frame(spark, "doc_id long, text string", []), encoder, str(tmp_path), end_id=0
    )
    index_df = (
        read_tokens(spark, str(tmp_path))
        .filter("doc_id = 3")
        .select("start", "n_tokens")
    )
    index_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(doc_id,3)" in plan and "ids:array" not in plan and index_df.isEmpty()
    )


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_rows = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    word_tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    byte_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)

    def compute_digests(ids: list[int]) -> list[str]:
        payloads = (
            pack_token_ids(ids),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return [hashlib.sha256(payload).hexdigest() for payload in payloads]

    encoded = [(doc_id, encode_text(word_tokenizer, text)) for doc_id, text in doc_rows]
    assert rows(bpe_round_trip(spark, sample_dir)) == [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded
    ]
    sequences = [[*encode_text(byte_tokenizer, text), 0] for _, text in doc_rows]
    index_entries = zip(doc_rows, accumulate(map(len, sequences), initial=0), sequences)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in index_entries
    ]
    assert rows(token_file_index(spark, sample_dir)) == expected
