"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every task contracts its edges into stars centred on their lowest-ranked nodes. Stars that
share a node form the edges of the next, smaller graph. Ranks are hashes reseeded on every iteration, so the
number of iterations is logarithmic in the size of the graph, even for a single long chain.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``n_nodes - 1`` of an in-memory graph."""
    parent = np.arange(n_nodes)
    # Union-find: link each edge's larger endpoint to the smaller one and compress paths until only self-loops remain.
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in each partition to the ``centre`` of its partition-local component."""

    def find_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        # Nodes are encoded in rank order, so the smallest code in a component is its centre.
        rank_order = np.argsort(np.concatenate([table["a_rank"], table["b_rank"]]))
        endpoints = (
            pa.concat_arrays(table["a"].chunks + table["b"].chunks)
            .take(rank_order)
            .dictionary_encode()
        )
        codes = np.empty(len(rank_order), np.int64)
        codes[rank_order] = endpoints.indices
        centres = local_connected_components(
            *np.split(codes, 2), len(endpoints.dictionary)
        )
        yield pa.record_batch(
            {"node": endpoints.dictionary, "centre": endpoints.dictionary.take(centres)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    symmetric_edges = edges.select(
        F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    )
    # Rebalancing co-locates a node's edges, but splits any partition that exceeds the advisory size.
    ranked_edges = symmetric_edges.hint("rebalance", "a").withColumns(
        {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked_edges.mapInArrow(
        find_centres, f"node {node_type}, centre {node_type}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the non-null edges ``(a, b)`` with its ``component``, a representative node."""
    mappings = []
    while True:
        # A node has at most one centre per task.
        node_centres = (
            _contract_to_stars(edges, len(mappings))
            .groupBy("node")
            .agg(F.collect_set("centre").alias("centres"))
        )
        node_centres, has_shared_nodes = materialize_with_aggregate(
            node_centres, F.bool_or(F.size("centres") > 1)
        )
        mappings.append(
            node_centres.select("node", F.array_min("centres").alias("component"))
        )
        if not has_shared_nodes:
            break
        centre_edges = node_centres.select(
            F.array_min("centres").alias("a"), F.explode("centres").alias("b")
        )
        edges = centre_edges.where(F.col("a") != F.col("b")).distinct()

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _join_components(mapping, "component", components).select(
            "node", F.col("_component").alias("component")
        )
    return components


def _join_components(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``_component``: the component of the row's node, or the node itself if it has no edges."""
    joined = df.join(components.toDF(node_col, "_component"), node_col, "left")
    return joined.withColumn("_component", F.coalesce("_component", node_col))


def label_groups(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Group the rows whose ``node_col`` values are equal or connected by ``edges``.

    Adds ``group_label``, the minimum ``label_col`` in the row's group, and ``group_size``, the group's row count.
    """
    with_components = materialize(
        _join_components(df, node_col, connected_components(edges))
    )
    groups = with_components.groupBy("_component").agg(
        F.min(label_col).alias("group_label"), F.count("*").alias("group_size")
    )
    return with_components.join(prepare_for_skew_join(groups), "_component").select(
        *df.columns, "group_label", "group_size"
    )
