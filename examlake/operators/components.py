"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the component size, and the number of edges never grows. Each step is
an aggregation and a many-to-one join, so no task has to hold a node's adjacency list in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from examlake.operators.joins import lookup_join
from examlake.runtime import write_through


def _find_min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges, scope).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, [*scope, "low"]).select(
        *scope, "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, scope), [*scope, "high"])
    return joined.selectExpr(
        *scope, "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes = endpoints.groupBy(*scope, "node").agg(
        F.max("is_high").alias("has_smaller"), count("*").alias("degree")
    )
    return nodes.filter("has_smaller AND degree > 1").isEmpty()


def find_connected_components(
    input_edges: DataFrame, endpoint_cols: tuple[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per connected node (``member``), with its component's ``group_id`` and ``group_size``.

    ``group_id`` is the minimum node in the component. ``endpoint_cols`` names the two node columns of an
    edge. Components are computed separately for each combination of ``scope`` values.
    """
    edges = input_edges.select(
        *scope,
        greatest(*endpoint_cols).alias("high"),
        least(*endpoint_cols).alias("low")
    )
    edges = write_through(edges.filter("high <> low"))
    while not _is_star_forest(edges, scope):
        edges = write_through(_small_star(_large_star(edges, scope), scope))

    leaves = edges.select(
        *scope, col("high").alias("member"), col("low").alias("group_id")
    )
    components = leaves.groupBy(*scope, "group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup_join(leaves, components, [*scope, "group_id"]).unionByName(
        components.withColumn("member", col("group_id"))
    )
