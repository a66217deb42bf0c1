"""Traverse each group's path from its start node, including paths too long for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    struct,
    udf,
    when,
)

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import find_skewed_groups
from crm_lake.session import configure_session
from crm_lake.sources.scratch import materialize


def walk_paths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `node` reachable from its group's start node, with its `distance` from the start.

    `edges` has one row per integer `node`, with a nullable `successor` and `is_start`. Traversal
    stops at a node with no successor or when it detects a cycle.
    """
    configure_session(edges.sparkSession)
    is_skewed = find_skewed_groups(edges, keys)
    if is_skewed is None:
        return _walk_locally(edges, keys)
    non_skewed_df = edges.filter(~is_skewed)
    skewed_df = edges.filter(is_skewed)
    return _walk_locally(non_skewed_df, keys).unionByName(
        _walk_by_pointer_doubling(skewed_df, keys)
    )


def _path_from(node: int | None, successors: dict[int, int | None]) -> list[int]:
    path = []
    while node in successors:
        path.append(node)
        node = successors.pop(node)
    return path


def _walk_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse each group in memory using a successor map. Each group must fit in a single task."""
    start = F.min(when(col("is_start"), col("node")))
    successors = map_from_entries(collect_list(struct("node", "successor")))
    groups = edges.groupBy(*keys).agg(
        *alias_columns(start=start, successors=successors)
    )
    path = udf(_path_from, "array<long>", useArrow=True)("start", "successors")
    steps = groups.select(*keys, posexplode(path).alias("distance", "node"))
    return steps.withColumn("distance", col("distance").cast("long"))


def _walk_by_pointer_doubling(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse with iterative joins. Each iteration doubles the jump length, so n nodes take log n iterations."""
    node_key = [*keys, "node"]
    jumps = edges.filter(col("successor").isNotNull()).select(*node_key, "successor")
    visited_df = edges.filter("is_start").select(
        *node_key, lit(0).cast("long").alias("distance")
    )
    jump_length = 1
    while True:
        next_nodes = visited_df.join(jumps, node_key).select(
            *keys,
            *alias_columns(
                node=col("successor"), distance=col("distance") + jump_length
            )
        )
        min_distances = (
            visited_df.union(next_nodes)
            .groupBy(*node_key)
            .agg(F.min("distance").alias("distance"))
        )
        visited_df = materialize(min_distances)
        jump_length = 2 * jump_length
        if visited_df.filter(col("distance") == jump_length - 1).isEmpty():
            return visited_df
        doubled_jumps = jumps.toDF(*keys, "origin", "node").join(jumps, node_key)
        jumps = materialize(
            doubled_jumps.select(*keys, col("origin").alias("node"), "successor")
        )
