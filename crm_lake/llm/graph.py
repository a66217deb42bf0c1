"""Shared steps for the near-duplicate operators: grouping exact duplicates, blocking and labelling components.

Both operators assign blocking keys so that similar items share at least one. Items are then partitioned into
blocks of bounded size and compared one tile at a time. For each item, a tile emits one connected item and
a link count, so the pairs within a large cluster are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    mode,
    pmod,
    struct,
    xxhash64,
)

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.components import connected_groups
from crm_lake.operators.skew import skew_safe_join

TILE_RESULT_SCHEMA = "node long, root long, n_links long"


def group_duplicates(items: DataFrame) -> DataFrame:
    """Replace `digest` with its group's minimum `id` (`node`) and size (`copies`). Null digests never match."""
    groups = (
        items.groupBy("digest")
        .agg(*alias_columns(node=F.min("id"), copies=count("*")))
        .filter("copies > 1")
    )
    singleton_defaults = {
        "node": coalesce("node", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return (
        skew_safe_join(items, groups, ["digest"])
        .withColumns(singleton_defaults)
        .drop("digest")
    )


def shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings (node, key) whose key has multiple nodes, adding the key's minimum node as `head`."""
    heads = (
        postings.groupBy("key")
        .agg(*alias_columns(head=F.min("node"), length=count("*")))
        .filter("length > 1")
    )
    return skew_safe_join(postings, heads.drop("length"), ["key"], "inner")


def assign_blocks(
    postings: DataFrame, block_size: int, weight: Column | None = None
) -> DataFrame:
    """Assign each node from `shared_postings` to a `block` (home, part) of total weight up to about `block_size`.

    A node's `home` is the most frequent `head` among its keys, which co-locates a cluster of near-duplicates.
    Clusters too large for one block are hash-partitioned into parts.
    """
    weight = lit(1) if weight is None else weight
    node_clusters = postings.groupBy("node").agg(
        *alias_columns(home=mode("head", deterministic=True), weight=F.max(weight))
    )
    oversized = (
        node_clusters.groupBy("home")
        .agg(ceil(F.sum("weight") / block_size).alias("parts"))
        .filter("parts > 1")
    )
    part = coalesce(pmod(xxhash64("node"), "parts"), lit(0))
    return skew_safe_join(node_clusters, oversized, ["home"]).select(
        "node", struct("home", part.alias("part")).alias("block")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (node, root) with `component_id`, the minimum node in its component."""
    links = edges.select(
        *alias_columns(tenant_id=lit(""), a=col("node"), b=col("root"))
    )
    return connected_groups(links).select("node", col("group_id").alias("component_id"))


def with_components(items: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add `component_id` and `n_links` (exact duplicates plus tile links) to the output of `group_duplicates`."""
    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return skew_safe_join(
        items,
        connected_components(tile_results).join(link_counts, "node", "left"),
        ["node"],
    ).withColumns(
        {
            "component_id": coalesce("component_id", "node"),
            "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
        }
    )
