"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
increases the edge count, and even a long chain converges in about log(length) steps.
Neighbours are only aggregated, never collected into a list, so very large components scale well.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.llm.corpus import materialize_step
from decoylens.operators.skew import lookup_join
from decoylens.workspace import release


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the ``root`` (smallest node) of its component.

    ``raw_edges`` has two node id columns. Direction, duplicates, self-loops and nulls are ignored.
    """
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize_step(
        edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous_edges = (
                materialize_step(step(edges).distinct(), "edges"),
                edges,
            )
            release(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(source_node.alias("node"), F.col("smallest").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    is_unconverged = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("open"))
        .filter("open")
        .count()
        == 0
    )
