"""Connected components by randomised contraction.

In each iteration, every node picks the lowest randomly ranked node in its neighbourhood as its
leader, and the edges are rewritten between leaders. This removes a constant fraction of the nodes
on average, so even long chains converge in a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Here the neighbourhood includes every node
reachable within a partition, which saves most iterations and spreads a hub over many leaders.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import join_skewed
from smeltery.sources.scratch import Steps, materialize

# Limits the number of edges that a task buffers in memory.
EDGES_PER_BATCH = 2_000_000
# Finish in a single task once the edge count is at most the batch size divided by this value.
_FINAL_STEP_DIVISOR = 10


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Find the connected components of undirected ``edges`` with integer columns ``a`` and ``b``.

    Returns one row per ``node`` that is connected to another node. ``component`` is the smallest
    node id in its component and ``size`` is the component's node count.
    """
    with Steps(edges.sparkSession) as scratch:
        edges, n_edges = scratch.store_counted(_deduplicate_edges(edges, "a", "b"))
        leader_maps = []
        while n_edges > edges_per_batch // _FINAL_STEP_DIVISOR:
            memberships = scratch.store(
                _elect_leaders(edges, len(leader_maps), edges_per_batch)
            )
            leaders = memberships.where("is_first").select("node", "leader")
            leader_maps.append(leaders)
            component_leaders = memberships.select("piece", "leader").distinct()
            contracted = component_leaders.join(leaders.toDF("piece", "other"), "piece")
            edges, n_edges = scratch.store_counted(
                _deduplicate_edges(contracted, "leader", "other")
            )

        labels = _find_local_components(
            edges.coalesce(1), len(leader_maps), edges_per_batch
        ).toDF("node", "leader")
        while leader_maps:
            joined = join_skewed(
                leader_maps.pop(), labels.toDF("leader", "final"), ["leader"]
            )
            labels = joined.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
            labels = scratch.store(labels) if leader_maps else labels
        labels = materialize(labels)

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = edges.where(F.col(src_col) != F.col(dst_col))
    endpoints = F.least(src_col, dst_col).cast("long"), F.greatest(
        src_col, dst_col
    ).cast("long")
    return without_self_loops.select(*endpoints).toDF("a", "b").distinct()


def _node_priority(node_col: str, iteration: int) -> Column:
    return F.xxhash64(node_col, F.lit(iteration))


def _find_local_components(
    edges: DataFrame, iteration: int, edges_per_batch: int
) -> DataFrame:
    ranked = edges.select(
        "a", "b", _node_priority("a", iteration), _node_priority("b", iteration)
    )
    return ranked.mapInArrow(
        _make_local_component_finder(edges_per_batch), "node long, piece long"
    )


def _elect_leaders(edges: DataFrame, iteration: int, edges_per_batch: int) -> DataFrame:
    """Return each node's local components (``piece``), with the lowest-ranked as its ``leader``."""
    local_components = _find_local_components(edges, iteration, edges_per_batch)
    # A node appears once per local component, regardless of its degree.
    priority_window = Window.partitionBy("node").orderBy(
        _node_priority("piece", iteration), "piece"
    )
    return local_components.withColumns(
        {
            "leader": F.first("piece").over(priority_window),
            "is_first": F.row_number().over(priority_window) == 1,
        }
    )


def _make_local_component_finder(edges_per_batch: int):
    """Build a ``mapInArrow`` function that labels each local component by its lowest-ranked node.

    The closure references nothing in this package, so executors need only NumPy and Arrow.
    """

    def label_components(batches):
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "piece": nodes[parent]})

    def find_components(batches):
        buffer, n_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_batch):
                buffer.append(batch.slice(start, edges_per_batch))
                n_edges += buffer[-1].num_rows
                if n_edges >= edges_per_batch:
                    yield label_components(buffer)
                    buffer, n_edges = [], 0
        if buffer:
            yield label_components(buffer)

    return find_components
