"""Connected components, computed locally within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from articlemill.llm.frames import Workspace, aggregate_for_skew_join


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges (``src``, ``dst``)."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots are omitted.

    ``input_edges`` has two columns of the same orderable type. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., SoCC 2014). Neither step increases
    the edge count, long chains converge in a logarithmic number of steps, and a node's neighbours
    are never collected in one place.
    """
    src, dst = (col(name) for name in input_edges.columns)
    oriented_edges = (
        input_edges.filter(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "root")
    )
    edges = workspace.store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.drop(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(new_src.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.select("node", lit(1).alias("roots"), lit(0).alias("is_root")).union(
        edges.select("root", lit(0), lit(1))
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
