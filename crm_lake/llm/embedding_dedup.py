"""Near-duplicate embeddings: list-decode to spherical-cap filters, join on filter id, verify cosine similarity.

The join shuffles only vector ids and filter ids. A vector itself is shuffled only if it shares a filter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from crm_lake.llm.arrays import Batches, list_lengths
from crm_lake.llm.cap_filters import CapFilters, l2_normalize
from crm_lake.llm.frames import (
    deduplicate_by_id,
    broadcast_if_small,
    exclude_ids,
    workspace,
)
from crm_lake.llm.graph import (
    TILE_RESULT_SCHEMA,
    assign_blocks,
    group_duplicates,
    shared_postings,
    with_components,
)
from crm_lake.llm.tasks import map_batches
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.components import find_leaders
from crm_lake.sources.scratch import materialize

# Filters per code for each vector in the table. Keeps collisions between unrelated vectors equally rare at any size.
_SPARSENESS = 2000


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (vec_id, embedding) whose double-precision cosine similarity is at least `threshold`.

    Returns each `vec_id` with `n_links`, `component_id` (the minimum id in its connected component) and `kept`
    (true for that minimum id). Pairs below the threshold are never linked. A pair exactly at the threshold is found
    with probability `recall`, and closer pairs with higher probability. Identical vectors are always linked.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Neither are
    vectors of different lengths. Rows with a null id are dropped, and duplicate ids keep the greatest
    vector. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    with workspace(embeddings.sparkSession) as stage:
        deduped = deduplicate_by_id(
            embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
        )
        vectors = deduped.select(col("vec_id").cast("long").alias("id"), "embedding")
        items = stage(
            group_duplicates(
                vectors.select(
                    "id",
                    *alias_columns(
                        digest=_embedding_digest(), length=size("embedding")
                    ),
                )
            )
        )
        n_distinct, max_length = (
            items.filter("id = node").agg(count("*"), F.max("length")).first()
        )
        filters = CapFilters.tuned(
            max_length or 0, _SPARSENESS * n_distinct, threshold, recall, seed
        )

        distinct_vectors = exclude_ids(
            vectors, items.filter("id != node").select("id")
        ).toDF("node", "embedding")
        postings = stage(
            shared_postings(
                stage(
                    _build_filter_postings(
                        distinct_vectors.filter(_is_valid_embedding()), filters
                    )
                )
            )
        )
        copy_counts = items.filter("id = node").select("node", "copies")
        blocks = stage(assign_blocks(postings, block_size).join(copy_counts, "node"))
        tiles = _build_tiles(postings, blocks).join(
            distinct_vectors.join(broadcast_if_small(blocks), "node"), "block"
        )

        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, threshold)

        tile_results = stage(
            tiles.groupBy("left", "right").applyInArrow(verify, TILE_RESULT_SCHEMA)
        )
        components = with_components(items, tile_results).withColumn(
            "kept", col("id") == col("component_id")
        )
        return materialize(
            components.select(
                col("id").alias("vec_id"), "n_links", "component_id", "kept"
            )
        )


def _is_valid_embedding() -> Column:
    # Spark sorts NaN above infinity, so checking the min and max catches every non-finite element.
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _embedding_digest() -> Column:
    hashes = alias_columns(
        high=xxhash64(lit(0), "embedding"), low=xxhash64(lit(1), "embedding")
    )
    return when(_is_valid_embedding(), struct(*hashes))


def _to_normalized_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    padded = np.zeros((len(vectors), dimensions))
    padded[np.arange(dimensions) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return l2_normalize(padded)


def _build_filter_postings(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    def list_decode(batches: Batches) -> Batches:
        for batch in batches:
            rows, keys = filters.passed(
                _to_normalized_matrix(batch["embedding"], filters.dimensions)
            )
            yield pa.record_batch({"node": batch["node"].take(rows), "key": keys})

    return map_batches(vectors, list_decode, "node long, key long")


def _build_tiles(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs that share a filter, with one row per `block` in the pair.

    Two vectors are compared in at most one tile, however many filters they share, so no link is counted twice.
    """
    block_index = postings.join(blocks, "node").select("key", "block").distinct()
    pairs = block_index.toDF("key", "left").join(
        block_index.toDF("key", "right"), "key"
    )
    tiles = pairs.filter(col("left") <= col("right")).select("left", "right").distinct()
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    return tile_blocks.withColumns(
        {f"is_{side}": col("block") == col(side) for side in ("left", "right")}
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = tile["embedding"].combine_chunks()
    copy_counts = tile["copies"].to_numpy()
    lengths = list_lengths(vectors)
    unit_vectors = _to_normalized_matrix(vectors, lengths.max())
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    is_comparable = (left[:, None] != right) & (lengths[left, None] == lengths[right])
    adjacency = is_comparable & (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    n_links = np.zeros(len(tile), np.int64)
    n_links[left], n_links[right] = (
        adjacency @ copy_counts[right],
        copy_counts[left] @ adjacency,
    )
    left_idx, right_idx = np.nonzero(adjacency)
    roots = tile["node"].take(find_leaders(len(tile), left[left_idx], right[right_idx]))
    return pa.table({"node": tile["node"], "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
