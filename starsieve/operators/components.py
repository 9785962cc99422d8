"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.settings import TASK_ROWS
from starsieve.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` with the ID of its connected ``component``.

    ``edges`` has the columns ``a`` and ``b``, both (possibly nested) structs of numbers. A component's ID
    is one of its nodes, so an isolated node can use itself as its ID without collisions.

    Each step contracts every node into the neighbour with the lowest random priority. That shrinks
    any graph by a constant factor, so long chains take logarithmically many steps (Łącki, Mirrokni
    and Włodarczyk, 2018). Once the edge count is small enough, a single task labels the remaining graph.
    """
    return _label_by_contraction(edges, step=0)


def label_by_min_node(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` with the minimum node of its component, in the column ``lowest``."""
    labels = materialize(connected_components(edges))
    components = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("n_nodes")
    )
    return join_summary(labels, components, ["component"], "n_nodes").select(
        "node", "lowest"
    )


def union_find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given in-memory edges from ``src`` to ``dst``.

    This is a vectorized union-find. Each iteration links roots to lower roots, then applies path compression.
    """
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _label_by_contraction(edges: DataFrame, step: int) -> DataFrame:
    edges = materialize(edges.select("a", "b"))
    if edges.count() <= TASK_ROWS.of(edges):
        return edges.repartition(1).mapInArrow(
            _label_small_graph, edges.toDF("node", "component").schema
        )

    leaders = GroupSummary(
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({step}, a) < xxhash64({step}, b), a, b) AS leader",
        )
        .groupBy("node")
        .agg(
            F.expr(f"min(struct(xxhash64({step}, leader), leader)).leader AS leader"),
            F.count("*").alias("degree"),
        ),
        "degree",
    )
    for endpoint in ("a", "b"):
        with_leader = leaders.attach(
            edges.withColumnRenamed(endpoint, "node"), ["node"]
        )
        edges = with_leader.drop("node", "degree").withColumnRenamed("leader", endpoint)
    contracted = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

    labels = _label_by_contraction(contracted, step + 1).withColumnRenamed(
        "node", "leader"
    )
    groups = leaders.table.groupBy("leader").count().join(labels, "leader", "left")
    return join_summary(leaders.table, groups, ["leader"], "count").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(name) for name in ("a", "b") for batch in batches]
    )
    fields = pa.Table.from_struct_array(endpoints).flatten().to_pandas()
    codes = fields.groupby(list(fields.columns), sort=False).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(codes, return_index=True)[1])
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(
                union_find_roots(len(nodes), *codes.reshape(2, -1))
            ),
        }
    )
