"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains need
only a few more iterations than short ones, and no step collects a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join


def with_component_id(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest node id in each row's connected component. ``edges`` has two node id columns."""
    roots = _contract_to_stars(edges).toDF(node_col, "_root")
    return (
        null_safe_join(df, roots, [node_col], "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Iterate until every edge connects a node directly to the smallest node in its component."""
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    ).filter("high != low")
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_lowest = null_safe_join(edges, _min_neighbours(edges), ["high"], "left")
    return with_lowest.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the higher endpoint of every edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
