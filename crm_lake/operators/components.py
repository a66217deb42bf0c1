"""Connected components of each tenant's records.

While any tenant's edge count exceeds the per-task limit, the graph is reduced by distributed
randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). This takes a logarithmic number of iterations regardless of path length. The remaining graph
is then labelled per tenant, with each tenant's edges known to fit in a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import get_group_limit, skew_safe_join
from crm_lake.session import configure_session
from crm_lake.sources.scratch import materialize


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add each row's `group_id` and `group_size`. An unlinked row forms a singleton component."""
    components = connected_groups(links).withColumnRenamed("node", id_column)
    return df.join(components, ["tenant_id", id_column], "left").withColumns(
        {
            "group_id": coalesce("group_id", id_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """Compute the connected components of the edge list `links` (tenant_id, a, b).

    Returns each linked `node` with its `group_id` (the component's minimum id) and `group_size`.
    """
    max_edges = get_group_limit(configure_session(links.sparkSession))
    links = materialize(_distinct_edges(links))
    contractions = []
    for seed in count():
        if (
            links.groupBy("tenant_id")
            .count()
            .filter(col("count") > max_edges)
            .isEmpty()
        ):
            break
        contractions.append(materialize(_pick_leaders(links, seed)))
        links = materialize(
            _distinct_edges(
                _replace_with_leaders(
                    _replace_with_leaders(links, "a", contractions[-1]),
                    "b",
                    contractions[-1],
                )
            )
        )

    id_type = links.schema["a"].dataType.simpleString()
    labels = links.groupBy("tenant_id").applyInArrow(
        _label_nodes, f"tenant_id string, node {id_type}, leader {id_type}"
    )
    for contraction in reversed(contractions):
        labels = _replace_with_leaders(contraction, "leader", materialize(labels))
    labels = materialize(labels)
    components = labels.groupBy("tenant_id", "leader").agg(
        *alias_columns(group_id=F.min("node"), group_size=F.count("*"))
    )
    return skew_safe_join(labels, components, ["tenant_id", "leader"], "inner").drop(
        "leader"
    )


def _distinct_edges(links: DataFrame) -> DataFrame:
    endpoints = alias_columns(a=least("a", "b"), b=greatest("a", "b"))
    return links.filter("a != b").select("tenant_id", *endpoints).distinct()


def _pick_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(*alias_columns(lot=xxhash64(lit(seed), endpoint), id=col(endpoint)))
        for endpoint in "ab"
    ]
    candidates = links.select(
        "tenant_id",
        *alias_columns(node=explode(array("a", "b")), best=least(*hashed_endpoints)),
    )
    return candidates.groupBy("tenant_id", "node").agg(
        F.min("best")["id"].alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their leaders, leaving unmatched ids unchanged."""
    id_mapping = leaders.select("tenant_id", "node", "leader").toDF(
        "tenant_id", column, "_new"
    )
    joined = df.join(id_mapping, ["tenant_id", column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _label_nodes(links: pa.Table) -> pa.Table:
    endpoints = pa.chunked_array(
        [*links["a"].chunks, *links["b"].chunks]
    ).combine_chunks()
    encoded = endpoints.dictionary_encode()
    nodes, (src, dst) = encoded.dictionary, encoded.indices.to_numpy().reshape(2, -1)
    tenant_ids = pa.repeat(links["tenant_id"][0], len(nodes))
    return pa.table(
        {
            "tenant_id": tenant_ids,
            "node": nodes,
            "leader": nodes.take(find_leaders(len(nodes), src, dst)),
        }
    )


def find_leaders(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given in-memory edges between `src` and `dst`."""
    leaders = np.arange(n_nodes)
    while (is_unmerged := leaders[src] != leaders[dst]).any():
        src = leaders[src[is_unmerged]]
        dst = leaders[dst[is_unmerged]]
        np.minimum.at(leaders, np.maximum(src, dst), np.minimum(src, dst))
        while (leaders[leaders] != leaders).any():
            leaders = leaders[leaders]
    return leaders
