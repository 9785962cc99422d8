"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.skew import GroupSummary
from starsieve.workspace import store


def star_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = store
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That root node gets no row of its own.

    ``edges`` has two numeric columns. Each step needs only a node's minimum neighbour, which is an
    aggregate, so no task holds a full adjacency list. Each step's result is written with ``materialize``.
    Iteration stops when every component is a star.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.filter("high != low").distinct())
        unsettled = GroupSummary(
            materialize(_find_unconverged_nodes(edges)), "degree", stored=True
        )
        if not unsettled.n_rows:
            return edges.toDF("node", "component")
        edges = step(edges, unsettled)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star. Only their edges can change."""
    return (
        edges.selectExpr("explode(array(high, low)) AS node", "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
        .filter("lowest < node AND degree > 1")
    )


def _large_star(edges: DataFrame, unsettled: GroupSummary) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = unsettled.attach(edges.withColumnRenamed("low", "node"), ["node"], "left")
    return joined.selectExpr("high", "coalesce(lowest, node) AS low")


def _small_star(edges: DataFrame, unsettled: GroupSummary) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = unsettled.attach(edges.withColumnRenamed("high", "node"), ["node"], "left")
    return joined.selectExpr(
        "IF(lowest < low, low, node) AS high", "coalesce(lowest, low) AS low"
    )
