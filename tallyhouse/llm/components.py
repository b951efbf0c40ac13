"""Connected components, computed locally to reduce each task's edges and then merged across the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.llm.runtime import map_batches, stage_narrow
from tallyhouse.operators.skew import join_parent
from tallyhouse.scratch import StagedData

Edges = tuple[np.ndarray, np.ndarray]

EDGE_SCHEMA = "node long, parent long"
_MAX_EDGES_IN_MEMORY = 1 << 20


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    src, dst = np.split(endpoint_indices, 2)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def contract_edges(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Apply :func:`build_spanning_stars` to a stream of edges, buffering a bounded number at a time."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(np.stack(edges))
        edge_count += len(edges[0])
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield build_spanning_stars(*np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield build_spanning_stars(*np.hstack(buffer))


def assign_component_ids(nodes_df: DataFrame, edges: StagedData) -> DataFrame:
    """Add ``component_id``, the minimum ``smallest_id`` in each node's component. ``node`` must be unique.

    ``edges`` has the columns ``node`` and ``parent``. Edge direction is ignored and duplicates are allowed.
    """
    if not edges.row_count:
        return nodes_df.selectExpr("*", "smallest_id AS component_id")
    roots = _find_roots(edges)
    connected_df = stage_narrow(
        roots.rows.join(nodes_df.select("node", "smallest_id"), "node"), roots.row_count
    ).rows
    min_ids_df = connected_df.groupBy("root").agg(
        *alias_exprs(reached="min(smallest_id)")
    )
    labels_df = join_parent(connected_df, min_ids_df, "root", "inner").select(
        "node", "reached"
    )
    component_id = F.coalesce("reached", "smallest_id").alias("component_id")
    return nodes_df.join(labels_df, "node", "left").select(
        *nodes_df.columns, component_id
    )


def _find_roots(input_edges: StagedData) -> StagedData:
    """Map each ``node`` that has an edge to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which takes
    few iterations even for a long chain. Each step is a min aggregation and a join, so no task has to collect all
    neighbours of a high-degree node.
    """
    contracted_df = map_batches(
        input_edges.rows.select("node", "parent").repartition("node"),
        _contract_partition,
        EDGE_SCHEMA,
    )
    edges = stage_narrow(contracted_df, input_edges.row_count)
    symmetric_edges = "inline(array(struct(node, parent AS other), struct(parent AS node, node AS other)))"
    aggregates = alias_exprs(
        root="least(node, min(other))", unsettled="min(other) < node AND count(*) > 1"
    )
    while True:
        roots_df = (
            edges.rows.selectExpr(symmetric_edges).groupBy("node").agg(*aggregates)
        )
        roots = stage_narrow(roots_df, edges.row_count, unsettled="count_if(unsettled)")
        if not roots.measured["unsettled"]:
            return roots
        large_star_df = edges.rows.join(
            roots.rows.selectExpr("node AS parent", "root"), "parent"
        ).select("node", "root")
        min_parent_df = join_parent(
            large_star_df,
            large_star_df.groupBy("node").agg(*alias_exprs(parent="min(root)")),
            "node",
            "inner",
        )
        small_star_df = min_parent_df.selectExpr(
            "IF(root = parent, node, root) AS node", "parent"
        )
        edges = stage_narrow(small_star_df.distinct(), edges.row_count)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
