"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from crm_lake.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    runs,
    split_words,
)
from crm_lake.llm.tasks import map_batches

# 2**64 divided by the golden ratio, the usual multiplier for mixing hashes.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BUCKETS = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's distinct shingles, as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    text_indices = parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    remaining = words.offsets[1:][text_indices] - np.arange(len(text_indices))
    hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
    shingles = np.zeros(len(text_indices), np.uint64)
    for step in range(width):
        shingles += hashes[step : step + len(shingles)] * (remaining > step)
        shingles *= _MULTIPLIER
        shingles ^= shingles >> 32
    is_shingle_start = remaining >= np.minimum(width, n_words)[text_indices]
    shingles = shingles[is_shingle_start].view(np.int64)
    text_indices = text_indices[is_shingle_start]
    offsets = lengths_to_offsets(is_shingle_start)[words.offsets]
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return lengths_to_offsets(is_distinct)[offsets], shingles[is_distinct]


def compute_shingles(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Compute `n_shingles`, a `digest` of the shingle set (null if empty) and `shingles` for each row (id, text).

    `shingles` is a consistent sample: it holds only hashes in a fixed `share` of the hash space, the same for all texts.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            offsets, values = shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(row) if len(row) else None
                for row in runs(to_list_array(offsets, values))
            ]
            is_sampled = (values & (_HASH_BUCKETS - 1)) < share * _HASH_BUCKETS
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        lengths_to_offsets(is_sampled)[offsets], values[is_sampled]
                    ),
                }
            )

    schema = "id long, n_shingles long, digest binary, shingles array<long>"
    return map_batches(texts.select("id", "text"), shingle_batches, schema)
