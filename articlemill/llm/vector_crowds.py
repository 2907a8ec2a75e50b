"""Dense clusters of near-duplicates, whose links are counted without being materialised.

A set of *m* near-duplicates has up to *m^2* links. A cluster represents them with one row per
member. Its core is the members within half the threshold angle of its centroid. By the triangle
inequality these are all linked to each other, so they are never compared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from articlemill.llm.components import connected_components
from articlemill.llm.frames import Workspace, aggregate_for_skew_join
from articlemill.llm.vector_pools import count_links

#: Safety margin on the core threshold for floating-point error in cosine similarity.
_MARGIN = 1e-9


class DenseClusters:
    """Tracks cluster ``members``: each ``node``, its cluster id (``crowd``) and ``is_core`` flag.

    A cluster's id is that of a node reachable by links from all its members. Members are never
    removed.
    """

    def __init__(self, nodes: DataFrame, threshold: float, workspace: Workspace):
        self._nodes = nodes
        self._threshold = threshold
        self._workspace = workspace
        schema = "node long, crowd long, is_core boolean"
        self.members = nodes.sparkSession.createDataFrame([], schema).limit(0)

    def gather(self, links: DataFrame, min_links: int) -> bool:
        """Create, grow and merge clusters; return whether ``links`` connected any dense nodes.

        Existing members and nodes with at least ``min_links`` links are dense. Connected dense
        nodes form a cluster, but new ones are admitted only if their similarity to its centroid
        meets the threshold: a long chain of dense nodes has few links for its size and is better
        left in the neighbour graph.
        """
        high_degree = links.groupBy("node").count().filter(col("count") >= min_links)
        dense_nodes = high_degree.select("node").union(self.members.select("node"))
        dense_links = links.join(
            dense_nodes.toDF("neighbour"), "neighbour", "left_semi"
        )
        dense_links = self._workspace.store(
            dense_links.join(dense_nodes, "node", "left_semi")["node", "neighbour"]
        )
        if dense_links.isEmpty():
            return False
        roots = connected_components(
            dense_links.union(self.members["node", "crowd"]), self._workspace
        )
        components = roots.union(roots.select("root", "root").distinct()).toDF(
            "node", "crowd"
        )
        candidates = _with_centroid_similarity(components.join(self._nodes, "node"))
        existing_members = self.members.select("node", lit(True).alias("is_member"))
        admitted = candidates.join(existing_members, "node", "left").filter(
            col("is_member") | (col("closeness") >= self._threshold)
        )
        half_angle_cosine = math.sqrt(max(1 + self._threshold, 0) / 2)
        is_core = (col("closeness") >= half_angle_cosine + _MARGIN).alias("is_core")
        self.members = self._workspace.store(admitted.select("node", "crowd", is_core))
        self._workspace.drop(dense_links, roots)
        return True

    def named(self, df: DataFrame, node_col: str, cluster_col: str) -> DataFrame:
        """Add ``cluster_col`` with the cluster id of ``node_col``, or null if it is unclustered."""
        return df.join(
            self.members["node", "crowd"].toDF(node_col, cluster_col), node_col, "left"
        )

    def edges_outside(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose ``node`` and ``neighbour`` are not in the same cluster."""
        labelled_edges = self.named(
            self.named(edges, "node", "own"), "neighbour", "other"
        )
        return labelled_edges.filter(expr("(own = other) IS NOT TRUE")).select(
            edges.columns
        )

    def link_counts(self) -> DataFrame:
        """Return partial ``linked_nodes`` and ``linked_rows`` counts within each cluster.

        Summing them by node gives each member's exact counts.
        """
        members = self.members.join(self._nodes["node", "copies"], "node")
        core_members = members.filter("is_core")
        core_sizes = aggregate_for_skew_join(
            core_members, "crowd", count("*").alias("n"), F.sum("copies").alias("rows")
        )
        core_link_counts = core_members.join(core_sizes, "crowd").selectExpr(
            "node", "n - 1", "rows - copies"
        )
        exclusion_group = when(col("is_core"), col("crowd")).alias("party")
        buckets = self.members.select(
            col("crowd").alias("pool"), "node", exclusion_group
        )
        return count_links(buckets, self._nodes, self._threshold).union(
            core_link_counts
        )


def _with_centroid_similarity(members: DataFrame) -> DataFrame:
    """Return each ``node`` and ``crowd`` with its cosine similarity to the cluster centroid."""
    vector = col("vector").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    unit_vectors = members.select(
        "node", "crowd", _l2_normalise(_divide_vector(vector, max_abs)).alias("unit")
    )
    sums = (
        unit_vectors.select("crowd", posexplode("unit"))
        .groupBy("crowd", "pos")
        .sum("col")
    )
    sorted_sums = array_sort(collect_list(struct("pos", col("sum(col)").alias("sum"))))
    centroids = aggregate_for_skew_join(
        sums, "crowd", _l2_normalise(sorted_sums["sum"]).alias("centre")
    )
    similarity = coalesce(_dot(col("unit"), col("centre")), lit(-1.0)).alias(
        "closeness"
    )
    return unit_vectors.join(centroids, "crowd").select("node", "crowd", similarity)


def _l2_normalise(vector: Column) -> Column:
    return _divide_vector(vector, sqrt(_dot(vector, vector)))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide a vector by a scalar.

    The divisor is repeated into an array because a lambda would recompute it for every element.
    """
    return zip_with(vector, array_repeat(divisor, size(vector)), try_divide)


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
