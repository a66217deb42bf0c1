"""Executor-side helpers for splitting text batches into word arrays and compressing integer arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text i are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace. Null or blank text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words.of(word_lists.flatten(), lengths_to_offsets(list_lengths(word_lists)))


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def runs(lists: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(list_lengths(lists))
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


class IntArrayCodec:
    """Compress and decompress integer arrays, using roughly the byte width that the values need.

    Values are split into byte planes (all first bytes, then all second bytes, and so on), so unused high
    bytes can be dropped. Shuffling these arrays moves several times less data than shuffling rows.
    """

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        planes = np.ascontiguousarray(
            values.astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        width = 1 + int(np.flatnonzero(planes.any(axis=1)).max(initial=0))
        stream = self._compressor.compressobj(size=width * len(values))
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes[:width]
        ]
        return b"".join([bytes([width]), *blocks, stream.flush()])

    def unpack(self, packed: bytes) -> np.ndarray:
        planes = np.frombuffer(
            self._decompressor.decompress(packed[1:]), np.uint8
        ).reshape(packed[0], -1)
        values = np.zeros((planes.shape[1], 8), np.uint8)
        values[:, : packed[0]] = planes.T
        return values.view("<i8").ravel()
