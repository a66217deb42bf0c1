"""Exact Jaccard self-join on word shingles, implemented as a T-occurrence search in a block-partitioned index.

A set of n shingles can only match sets that contain at least T = ceil(similarity * n) of them:

1. Deduplicate identical sets, and prune sets with more than n - T shingles that occur nowhere else.
2. Sort each remaining set's shingles by posting list length. The first shingle common to two matching sets is
   among the first n - T + 1 of each, so only those prefixes are used to route queries (prefix filtering).
3. Partition the sets into small blocks. Route each query to the blocks in its prefix's posting lists, where
   DivideSkip computes the exact overlaps.

Each set is first compared with a few members of its own cluster. This connects a large cluster of near-duplicates
in linear time, after which only posting lists that still span multiple components need to be searched.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crm_lake.llm.arrays import runs
from crm_lake.llm.divide_skip import InvertedIndex
from crm_lake.llm.frames import (
    deduplicate_by_id,
    broadcast_if_small,
    exclude_ids,
    workspace,
)
from crm_lake.llm.graph import (
    TILE_RESULT_SCHEMA,
    assign_blocks,
    connected_components,
    group_duplicates,
    shared_postings,
    with_components,
)
from crm_lake.llm.shingles import compute_shingles
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.components import find_leaders
from crm_lake.operators.skew import skew_safe_join
from crm_lake.sources.scratch import Stage, materialize

# Prefilter sample size, as a multiple of the number of a set's shingles that a match may be missing.
_PREFILTER_MARGIN = 5 / 3
_FAMILY_BLOCK_SIZE = 8
# A document adds one unit of block weight per this many shingles, which bounds memory per tile.
_SHINGLES_PER_WEIGHT_UNIT = 2048


def find_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_size: int = 256,
) -> DataFrame:
    """Link documents (doc_id, text) whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Returns each `doc_id` with `n_shingles` and `component_id`, the minimum id in its connected component.
    `count_links` adds `n_links`, which requires comparing all pairs in a near-duplicate cluster, in bounded tiles.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and is never truncated. A text with fewer than
    `width` words forms a single shingle. Null or blank text has no shingles and is never linked.
    Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns
    are ignored. Empty input returns no rows.
    """
    if not (width >= 1 and 0 < percent <= 100):
        raise ValueError("width must be 1 or more, and percent from 1 to 100")
    with workspace(docs.sparkSession) as stage:
        deduped = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
        texts = deduped.select(col("doc_id").cast("long").alias("id"), "text")
        sampled = stage(
            compute_shingles(
                texts, width, share=_PREFILTER_MARGIN * (1 - percent / 100)
            )
        )
        items = stage(group_duplicates(sampled.select("id", "n_shingles", "digest")))
        candidates = stage(_prefilter_candidates(items, sampled, percent))
        full_sets = stage(
            compute_shingles(
                texts.join(broadcast_if_small(candidates.select("id")), "id"), width
            )
        )
        sets = stage(_sort_shingles_by_frequency(full_sets, candidates, percent))

        prefix_length = size("shingles") - _required_overlap(percent) + 1
        postings = sets.select(
            "node",
            "places",
            explode(F.slice("shingles", 1, prefix_length.cast("int"))).alias("key"),
        )
        prefix_postings = stage(shared_postings(postings))
        if count_links:
            tile_results = stage(
                _search_posting_lists(
                    sets, prefix_postings, prefix_postings, percent, block_size, stage
                )
            )
        else:
            tile_results = _find_spanning_edges(
                sets, prefix_postings, percent, block_size, stage
            )
        components = with_components(items, tile_results).withColumnRenamed(
            "id", "doc_id"
        )
        return materialize(
            components.select(
                "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
            )
        )


def _required_overlap(percent: int) -> Column:
    return expr(f"(n_shingles * {percent} + 99) div 100")


def _prefilter_candidates(
    items: DataFrame, sampled: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct sets, pruning those with too many unshared shingles to reach the required overlap."""
    distinct_sets = exclude_ids(sampled, items.filter("id != node").select("id"))
    postings = distinct_sets.select("id", explode("shingles").alias("key"))
    frequencies = postings.groupBy("key").agg(
        *alias_columns(length=count("*"), id=F.min("id"))
    )
    unshared_counts = (
        frequencies.filter("length = 1")
        .groupBy("id")
        .agg(count("*").alias("n_unshared"))
    )
    sets = items.filter("id = node AND n_shingles > 0").join(
        unshared_counts, "id", "left"
    )
    max_overlap = col("n_shingles") - coalesce("n_unshared", lit(0))
    return sets.filter(max_overlap >= _required_overlap(percent)).select(
        "id", "n_shingles", "copies"
    )


def _sort_shingles_by_frequency(
    full_sets: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Keep each set's shared `shingles`, sorted rarest first, and drop sets with too few to match."""
    postings = full_sets.select("id", explode("shingles").alias("key"))
    frequencies = (
        postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1")
    )
    shared = skew_safe_join(postings, frequencies, ["key"], "inner").repartition("id")
    sorted_sets = shared.groupBy("id").agg(
        sort_array(collect_list(struct("length", "key")))["key"].alias("shingles")
    )
    sets = sorted_sets.join(candidates, "id").filter(
        size("shingles") >= _required_overlap(percent)
    )
    return sets.withColumn(
        "places", ceil(size("shingles") / _SHINGLES_PER_WEIGHT_UNIT)
    ).withColumnRenamed("id", "node")


def _find_spanning_edges(
    sets: DataFrame,
    prefix_postings: DataFrame,
    percent: int,
    block_size: int,
    stage: Stage,
) -> DataFrame:
    """Find enough edges to span every component, skipping searches among already connected sets."""
    cluster_blocks = stage(
        assign_blocks(prefix_postings, _FAMILY_BLOCK_SIZE, col("places"))
    )
    probes = cluster_blocks.withColumn(
        "block", col("block").withField("part", lit(0).cast("long"))
    )
    cluster_edges = stage(
        _search_blocks(sets, cluster_blocks, probes, percent, block_size)
    )

    labelled = prefix_postings.join(connected_components(cluster_edges), "node", "left")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "node"))
    component_counts = labelled.groupBy("key", "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"]
    unresolved_keys = (
        component_counts.groupBy("key")
        .agg(*alias_columns(n_components=count("*"), largest=largest))
        .filter("n_components > 1")
    )
    unresolved_postings = stage(
        skew_safe_join(labelled, unresolved_keys, ["key"], "inner")
    )
    if unresolved_postings.isEmpty():
        return cluster_edges
    # In any cross-component pair, at least one set is outside the list's largest component, so only those need to query.
    queries = unresolved_postings.filter("component_id != largest")
    return cluster_edges.union(
        stage(
            _search_posting_lists(
                sets, unresolved_postings, queries, percent, block_size, stage
            )
        )
    )


def _search_posting_lists(
    sets: DataFrame,
    indexed_postings: DataFrame,
    queries: DataFrame,
    percent: int,
    block_size: int,
    stage: Stage,
) -> DataFrame:
    """Run each query against every block that has an indexed posting for one of its keys."""
    blocks = stage(assign_blocks(indexed_postings, block_size, col("places")))
    block_index = (
        indexed_postings.join(blocks, "node").select("key", "block").distinct()
    )
    probes = (
        skew_safe_join(queries, block_index, ["key"], "inner")
        .select("node", "block")
        .distinct()
    )
    return _search_blocks(sets, blocks, stage(probes), percent, block_size)


def _search_blocks(
    sets: DataFrame, blocks: DataFrame, probes: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Run the `probes` (node, block). Hot blocks are replicated across tiles, with their queries split among them."""
    probes = probes.join(sets.select("node", "places"), "node")
    tile_counts = probes.groupBy("block").agg(
        ceil(F.sum("places") / block_size).alias("n_tiles")
    )
    queries = skew_safe_join(probes, tile_counts, ["block"], "inner").select(
        "node",
        "block",
        *alias_columns(
            tile=pmod(xxhash64("node", "block"), "n_tiles"), is_query=lit(True)
        ),
    )
    members = blocks.join(tile_counts, "block").select(
        "node",
        "block",
        *alias_columns(
            tile=explode(sequence(lit(0), col("n_tiles") - 1)), is_query=lit(False)
        ),
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, percent)

    return (
        queries.union(members)
        .join(sets, "node")
        .groupBy("block", "tile")
        .applyInArrow(search, TILE_RESULT_SCHEMA)
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    nodes, sizes, copy_counts, is_query = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "is_query")
    )
    sets = runs(tile["shingles"].combine_chunks())
    members = np.flatnonzero(~is_query)
    adjacency = np.zeros((len(tile), len(members)), bool)
    if len(members):
        index = InvertedIndex([sets[member] for member in members])
        for query in np.flatnonzero(is_query):
            candidates, overlaps = index.search(
                sets[query], (int(sizes[query]) * percent + 99) // 100
            )
            adjacency[query, candidates] = 100 * overlaps >= percent * (
                sizes[query] + sizes[members[candidates]] - overlaps
            )
    query_idx, member_idx = np.nonzero(adjacency)
    roots = nodes[find_leaders(len(tile), query_idx, members[member_idx])]
    n_links = (adjacency & (nodes[:, None] != nodes[members])) @ copy_counts[members]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        (nodes != roots) | (n_links > 0)
    )
