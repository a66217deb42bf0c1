"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of pieces.

Each distinct word is encoded once. A bounded set of the most frequent words, which covers most of any text,
is broadcast and joined map-side to avoid shuffle skew from hot keys. All other words go through a shuffle
join, and their token ids are merged back into their documents by position.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from crm_lake.llm.arrays import (
    Batches,
    IntArrayCodec,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    runs,
)
from crm_lake.llm.frames import (
    most_frequent,
    configure_python_workers,
    store,
    text_or_empty,
    workspace,
)
from crm_lake.llm.tasks import map_batches
from crm_lake.llm.word_encoder import (
    MAX_SHARED_WORD_BYTES,
    WordEncoder,
    pre_tokenize,
    concat_word_ids,
    lookup_word_indices,
)
from crm_lake.operators.columns import alias_columns

_TEXT_KEY = ["key", "text_hash"]
_IDS_PER_BATCH = 1 << 18
# Passing a row to Python costs far more than joining an id, so each row of the decoding join holds several ids.
_IDS_PER_ROW = 8
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class _PackedWords:
    """Words and their token ids as compressed Arrow streams, deserialized only on workers and once per worker."""

    SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

    def __init__(self, parts: list[bytes]):
        self._parts = parts

    @cached_property
    def table(self) -> pa.RecordBatch:
        batches = [pa.ipc.open_stream(part).read_next_batch() for part in self._parts]
        return (
            pa.concat_batches(batches)
            if batches
            else pa.RecordBatch.from_pylist([], self.SCHEMA)
        )


def build_word_table(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Return every distinct `word` in the texts, with its count `n` and token `ids`."""
    configure_python_workers(docs.sparkSession)

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = pre_tokenize(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )

    @arrow_udf("array<int>")
    def encode(words: pa.Array) -> pa.Array:
        return encoder.encode_words(words)

    counts = map_batches(docs.select("text"), count_words, "word string, n long")
    return (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn("ids", encode("word"))
    )


def encode_documents(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Encode each (doc_id, text) row, returning `doc_id`, token `ids`, and `id_bytes` (the ids packed as uint32).

    The bytes are little-endian. Null or empty text yields no ids, and texts and words are never truncated.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored. Empty input gives an empty result.
    """
    spark, text = docs.sparkSession, text_or_empty()
    key = coalesce(col("doc_id").cast("long"), xxhash64(text))
    texts = docs.select(
        col("doc_id").cast("long"),
        *alias_columns(key=key, text_hash=F.hash(text), text=text),
    )
    with workspace(spark) as stage:
        word_table = stage(build_word_table(texts, encoder))
        frequent_words = _broadcast_frequent_words(word_table)
        rare_words = (
            _extract_rare_words(texts, frequent_words)
            .join(word_table, "word")
            .repartition(*_TEXT_KEY)
        )
        ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
        deduplicated = rare_words.dropDuplicates([*_TEXT_KEY, "position"])
        rare_ids = store(
            deduplicated.groupBy(*_TEXT_KEY).agg(ordered_ids.alias("rare_ids")),
            "rare-words",
        )
    # A broadcast join would run rank lookup and assembly in one task, requiring an extra Python worker per core.
    return _assemble_token_ids(
        _lookup_word_ranks(texts, frequent_words).join(
            rare_ids.hint("merge"), _TEXT_KEY, "left"
        ),
        frequent_words,
    )


def _broadcast_frequent_words(word_table: DataFrame) -> Broadcast:
    """Broadcast a bounded set of the most frequent short words, in descending order of frequency."""

    def serialize(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, _PackedWords.SCHEMA, options=options
            ) as stream:
                stream.write_batch(batch.cast(_PackedWords.SCHEMA))
            yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})

    frequent_words = most_frequent(
        word_table.filter(octet_length("word") <= MAX_SHARED_WORD_BYTES)
    )
    parts = map_batches(
        frequent_words.orderBy(desc("n"), "word").select("word", "ids"),
        serialize,
        "part binary",
    )
    return word_table.sparkSession.sparkContext.broadcast(
        _PackedWords([part for (part,) in parts.collect()])
    )


def _extract_rare_words(texts: DataFrame, frequent_words: Broadcast) -> DataFrame:
    def extract(batches: Batches) -> Batches:
        for batch in batches:
            words = pre_tokenize(batch["text"])
            rare_indices = np.flatnonzero(
                (
                    lookup_word_indices(
                        frequent_words.value.table["word"], words.vocabulary
                    )
                    < 0
                )[words.codes]
            )
            row_indices = parent_indices(words.offsets)[rare_indices]
            occurrences = (
                batch.select(_TEXT_KEY)
                .take(row_indices)
                .append_column(
                    "position", pa.array(rare_indices - words.offsets[row_indices])
                )
            )
            yield occurrences.append_column(
                "word", words.vocabulary.take(words.codes[rare_indices])
            )

    return map_batches(
        texts, extract, "key long, text_hash int, position long, word string"
    )


def _lookup_word_ranks(texts: DataFrame, frequent_words: Broadcast) -> DataFrame:
    """Replace each text with the 1-based frequency `ranks` of its words, using 0 for rare words."""

    def lookup_ranks(batches: Batches) -> Batches:
        codec = IntArrayCodec()
        for batch in batches:
            words = pre_tokenize(batch["text"])
            word_indices = lookup_word_indices(
                frequent_words.value.table["word"], words.vocabulary
            )
            ranks = to_list_array(words.offsets, (word_indices + 1)[words.codes])
            packed = pa.array(map(codec.pack, runs(ranks)), pa.binary())
            yield batch.drop_columns("text").append_column("ranks", packed)

    return map_batches(
        texts, lookup_ranks, "doc_id long, key long, text_hash int, ranks binary"
    )


def _assemble_token_ids(df: DataFrame, frequent_words: Broadcast) -> DataFrame:
    def assemble(batches: Batches) -> Batches:
        codec = IntArrayCodec()
        frequent_ids = frequent_words.value.table["ids"]
        for batch in batches:
            # Token ids are several times larger than the compressed ranks, so process each batch in chunks.
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["ranks"]).to_numpy()) // _IDS_PER_BATCH
            )
            for row_indices in np.split(
                np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                chunk = batch.take(row_indices)
                ranks = [codec.unpack(packed) for packed in chunk["ranks"].to_pylist()]
                word_indices = np.concatenate(ranks) - 1
                rare_ids = chunk["rare_ids"].flatten()
                word_indices[word_indices < 0] = len(frequent_ids) + np.arange(
                    len(rare_ids)
                )
                word_ids = pa.concat_arrays(
                    [frequent_ids, rare_ids.cast(frequent_ids.type)]
                ).take(word_indices)
                ids = concat_word_ids(
                    word_ids,
                    lengths_to_offsets([len(doc_ranks) for doc_ranks in ranks]),
                )
                id_bytes = pa.array(
                    [token_ids.astype("<u4").tobytes() for token_ids in runs(ids)],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, "id_bytes": id_bytes}
                )

    words = df.select("doc_id", "ranks", "rare_ids")
    return map_batches(words, assemble, "doc_id long, ids array<int>, id_bytes binary")


def build_piece_table(spark: SparkSession, encoder: WordEncoder) -> DataFrame:
    """Map each token `id` to its decoded bytes (`piece`). Without a decoder, every token is prefixed with a space."""
    vocabulary = encoder.vocabulary()
    if encoder.decoder_type is None:
        pieces = [f" {token}".encode() for token in vocabulary]
    elif encoder.decoder_type == "ByteLevel":
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocabulary
        ]
    else:
        raise ValueError(f"A {encoder.decoder_type} decoder is not supported")
    return spark.createDataFrame(
        pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})
    )


def decode_documents(encoded: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Decode each row's `ids`, including special tokens, into a `decoded` column.

    The piece table is bounded by the vocabulary size and broadcast-joined to the ids, so each row's pieces stay
    contiguous and ordered without a shuffle. Null or unknown ids add no text, a null array is returned as empty,
    and invalid UTF-8 becomes U+FFFD. All rows are preserved, and an existing `decoded` column is replaced.
    """
    spark = configure_python_workers(encoded.sparkSession)
    passthrough = encoded.drop("ids", "decoded")
    row = struct(*(col(f"`{name.replace('`', '``')}`") for name in passthrough.columns))
    n_ids = greatest(size("ids"), lit(0))
    slots = range(_IDS_PER_ROW)
    starts = sequence(lit(0), greatest(n_ids - 1, lit(0)), lit(_IDS_PER_ROW))
    chunks = transform(
        starts,
        lambda start: array(*(get("ids", start + slot).cast("int") for slot in slots)),
    )
    df = encoded.select(
        struct(*alias_columns(row=row, n_ids=n_ids)).alias("head"), "ids"
    )
    df = df.select("head", posexplode(chunks).alias("position", "ids"))
    piece_table = store(build_piece_table(spark, encoder).coalesce(1), "pieces")
    for slot in slots:
        piece_lookup = broadcast(piece_table.toDF("id", f"piece_{slot}"))
        df = df.withColumn("id", get("ids", slot)).join(piece_lookup, "id", "left")
    piece = concat(*(coalesce(f"piece_{slot}", lit(b"")) for slot in slots))
    pieces = df.select(
        when(col("position") == 0, col("head")).alias("head"),
        "ids",
        piece.alias("piece"),
    )
    schema = (
        StructType()
        .add("head", pieces.schema["head"].dataType)
        .add("ids", ArrayType(IntegerType()))
    )
    texts = map_batches(
        pieces, _group_pieces_by_document, schema.add("text", BinaryType())
    )
    text = expr("substring(text, 2)") if encoder.decoder_type is None else col("text")
    return texts.select(
        "head.row.*", "ids", make_valid_utf8(text.cast("string")).alias("decoded")
    )


def _group_pieces_by_document(batches: Batches) -> Batches:
    """Reassemble each document from its pieces. A non-null `head` marks the first piece of a document."""
    buffered, n_buffered_ids = [], 0
    for batch in batches:
        if (
            n_buffered_ids >= _IDS_PER_BATCH
            and (start := pc.index(batch["head"].is_valid(), True).as_py()) >= 0
        ):
            yield _concat_document_pieces(pa.concat_batches([*buffered, batch[:start]]))
            buffered = []
            n_buffered_ids = 0
            batch = batch[start:]
        buffered.append(batch)
        n_buffered_ids += len(batch) * _IDS_PER_ROW
    if buffered:
        yield _concat_document_pieces(pa.concat_batches(buffered))


def _concat_document_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    headers = batch["head"].drop_null()
    n_ids = headers.field("n_ids").to_numpy()
    # A document with no ids still has one row, and each document's last row is padded.
    offsets = lengths_to_offsets(np.maximum(-(-n_ids // _IDS_PER_ROW), 1))
    if not np.array_equal(
        offsets, [*pc.indices_nonzero(batch["head"].is_valid()).to_numpy(), len(batch)]
    ):
        raise RuntimeError("The pieces of a document did not arrive together")
    ends = np.repeat(
        offsets[:-1] * _IDS_PER_ROW + n_ids, np.diff(offsets) * _IDS_PER_ROW
    )
    ids = to_list_array(
        lengths_to_offsets(n_ids),
        batch["ids"].flatten().filter(np.arange(len(ends)) < ends),
    )
    return pa.record_batch(
        {
            "head": headers,
            "ids": ids,
            "text": pc.binary_join(to_list_array(offsets, batch["piece"]), b""),
        }
    )
