"""Tokenize text word by word so that repeated words are encoded only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crm_lake.llm.arrays import Words, to_list_array, list_lengths, lengths_to_offsets

# Maximum byte length of a cached or broadcast word, which bounds the size of those lookup tables.
MAX_SHARED_WORD_BYTES = 32

_MAX_CACHED_WORDS = 1 << 19
_WORDS_PER_CALL = 512
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "It's 12 o'clock,  World!\n\nÉté \u00a0 end. "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: pa.Array) -> Words:
    """Split texts losslessly before each space or newline that follows a visible character.

    No token spans these boundaries. Words keep their leading whitespace, which byte-level tokenizers encode.
    """
    texts = texts.fill_null("").cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return Words.of(words, np.searchsorted(word_offsets, text_offsets))


def lookup_word_indices(table_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Hash-join distinct `words` to `table_words` and return each word's table index, or -1 if missing."""
    matches = pc.index_in(table_words, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def concat_word_ids(word_ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids, in order, into one list per text."""
    return to_list_array(
        lengths_to_offsets(list_lengths(word_ids))[offsets], word_ids.flatten()
    )


class WordEncoder:
    """Encoder that matches the `tokenizers` library's output with no added special tokens, truncation or padding.

    The tokenizer is loaded on the driver and broadcast to the executors. Tokenizers whose output depends on
    neighbouring words are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe_words = pre_tokenize(pa.array([_PROBE_TEXT]))
        probe_ids = (
            _encode(tokenizer, probe_words.vocabulary)
            .take(probe_words.codes)
            .flatten()
            .to_pylist()
        )
        if probe_ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
            raise ValueError(f"The tokenizer in {path} cannot be applied word by word")
        self.decoder_type = (json.loads(tokenizer_json)["decoder"] or {}).get("type")
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Each Python worker keeps its copy of a broadcast, so the cache stays warm across tasks.
        self._memo = spark.sparkContext.broadcast({})

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.value.get_vocab()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        return _encode(self._tokenizer.value, words)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each full text, using a bounded per-worker cache of encoded words."""
        words = pre_tokenize(texts)
        cache = self._memo.value
        cached_words, cached_ids = cache.get("table") or (
            words.vocabulary[:0],
            self.encode_words(words.vocabulary[:0]),
        )
        indices = lookup_word_indices(cached_words, words.vocabulary)
        new_words = words.vocabulary.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([cached_ids, self.encode_words(new_words)])
        if len(cached_words) < _MAX_CACHED_WORDS:
            cached_words = pa.concat_arrays([cached_words, new_words])
            is_cacheable = pc.less_equal(
                pc.binary_length(cached_words), MAX_SHARED_WORD_BYTES
            )
            cache["table"] = cached_words.filter(is_cacheable), ids.filter(is_cacheable)
        return concat_word_ids(ids.take(indices[words.codes]), words.offsets)


def _encode(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(word_list), _WORDS_PER_CALL):
        batch = word_list[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )
