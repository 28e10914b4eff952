"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and each iteration roughly halves the length of a path.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.storage.scratch import checkpoint_result, scratch_scope, stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it.

    ``input_edges`` has two columns, one per endpoint. The smallest node of each component has no
    row in the result.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    )
    steps = cycle([_large_star, _small_star])
    with scratch_scope(input_edges.sparkSession):
        while True:
            edges = stage(edges.filter("node != peer").distinct())
            neighbourhoods = stage(_find_min_neighbours(edges))
            # Converged once every component is a star: nodes with a smaller neighbour have degree 1.
            if neighbourhoods.filter(f"lowest < node AND {KEY_ROWS} > 1").isEmpty():
                return checkpoint_result(edges.toDF("node", "component"))
            edges = next(steps)(edges, neighbourhoods)


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = neighbourhoods.withColumnRenamed("node", "peer")
    joined = join_lookup(edges, min_neighbours, ["peer"], is_staged=True)
    return joined.selectExpr("node", "least(peer, lowest) AS peer")


def _small_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, neighbourhoods, ["node"], is_staged=True)
    return joined.selectExpr("if(peer = lowest, node, peer) AS node", "lowest AS peer")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Build a lookup table of each node's degree and ``lowest`` neighbour."""
    symmetric_edges = edges.unionByName(edges.toDF("peer", "node"))
    return symmetric_edges.groupBy("node").agg(
        key_rows(), F.min("peer").alias("lowest")
    )
