"""Find near-duplicate vectors with NN-Descent on a k-NN graph (Dong et al., WWW 2011)."""

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    forall,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from articlemill.llm.components import connected_components
from articlemill.llm.frames import MAX_ID, Workspace, coalesce_id, store
from articlemill.llm.vector_crowds import DenseClusters
from articlemill.llm.vector_pools import (
    SLICE_SIZE,
    pairwise_cosine_similarity,
    iter_matrices_by_dimension,
    generate_candidates,
    assign_lsh_buckets,
    split_large_buckets,
    required_lsh_tables,
)
from articlemill.runtime.session import ship_package

_log = logging.getLogger(__name__)

_OUTPUT_COLUMNS = ["n_links", "component_id", "kept"]

#: Sentinel below any possible cosine similarity.
_NO_MIN_SIMILARITY = -2.0

#: Minimum default number of LSH tables. Small inputs need fewer, but extra tables are cheap there.
_MIN_TABLES = 20

#: Limit the LSH tables per step so that disk usage does not grow with the total table count.
_TABLES_PER_STEP = 24

#: Limit the probe batches per scan, since all probes in a scan are broadcast to every executor.
_BATCHES_PER_SCAN = 8

_PROBES_PER_BLOCK = 512


@dataclass(frozen=True)
class SearchConfig:
    """Parameters that trade search cost for recall. None of them can cause false positives."""

    #: Initial size of a neighbour list, and its growth factor once it is saturated with links.
    neighbours: int = 8
    growth: int = 16
    #: Neighbours with this many links each form a dense cluster, whose links are only counted.
    crowd_links: int = 32
    #: Number of LSH tables used to seed the neighbour lists. Defaults to enough for two vectors at
    #: the threshold to collide with probability ``meeting_chance``, regardless of input size.
    tables: int | None = None
    meeting_chance: float = 0.999
    #: The search converges when no list is saturated and at most this fraction gained a link.
    tolerance: float = 0.001
    #: Recall is estimated by comparing batches of about this many vectors with all others, until
    #: ``linked_probes`` of them have a true link or all vectors have been checked.
    probes: int = 2048
    linked_probes: int = 256
    #: Below this estimated recall, the search restarts with new LSH tables, keeping its graph.
    target_recall: float = 0.98
    max_starts: int = 8
    seed: int = 42


class NearDuplicateResult(NamedTuple):
    """The annotated ``rows`` and the estimated fraction of true links found.

    ``recall`` is the lower of the estimates inside and outside dense clusters. It is ``None`` if no
    two distinct vectors meet the threshold, in which case recall is undefined.
    """

    rows: DataFrame
    recall: float | None


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, search: SearchConfig = SearchConfig()
) -> NearDuplicateResult:
    """Link rows whose ``embedding`` cosine similarity (in float64) is at least ``threshold``.

    Each distinct vector keeps a list of its nearest known neighbours. Every iteration compares a
    vector's forward and reverse neighbours pairwise and updates the lists with closer matches.
    Lists saturated with links are expanded, so the number of links is unbounded. Links within a
    dense cluster of near-duplicates are removed from the lists and counted exactly. Other links can
    be missed, so recall is estimated against a brute-force search. Sparser links require a larger
    sample; with almost none, the estimate compares all pairs.

    Adds the following columns, replacing any with the same name; other columns pass through:

    * ``n_links``: the number of other rows directly linked to this row
    * ``component_id``: the minimum ``vec_id`` in the row's connected component, including its own
    * ``kept``: whether ``component_id`` equals the row's own id

    All rows are returned. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Vectors of different dimensions are never linked. Identical vectors and
    duplicate rows link to each other and are searched once. Null ids sort last. Empty input yields
    empty output.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    is_float32 = dict(vectors.dtypes).get("embedding") == "array<float>"
    vector = _valid_vector_or_null(
        col("embedding").cast("array<float>" if is_float32 else "array<double>")
    )
    rows = vectors.drop(*_OUTPUT_COLUMNS).select(
        coalesce_id("vec_id").alias("id"),
        vector.alias("vector"),
        struct("*").alias("row"),
    )
    with Workspace(spark) as workspace:
        nodes = workspace.store(_deduplicate_vectors(rows))
        graph = _NeighbourGraph(nodes, threshold, search, workspace)
        for attempt in range(search.max_starts):
            graph.descend(attempt)
            link_counts = workspace.store(graph.link_counts())
            recalls = [
                _estimate_recall(g, nodes, link_counts, threshold, search, attempt)
                for g in graph.groups()
            ]
            recall = min(
                (estimate for estimate in recalls if estimate is not None), default=None
            )
            if recall is None or recall >= search.target_recall:
                break
        else:
            _log.warning("The audited recall is only %.3f; use more tables.", recall)
        clusters = store(
            _compute_clusters(nodes, graph.connections(), link_counts, workspace)
        )

    vec_id = col("row.vec_id").cast("long")
    component_id = coalesce(nullif(col("root"), lit(MAX_ID)), vec_id)
    output_exprs = (
        coalesce("n_links", lit(0)),
        component_id,
        component_id.eqNullSafe(vec_id),
    )
    output_cols = (
        column.alias(name) for column, name in zip(output_exprs, _OUTPUT_COLUMNS)
    )
    return NearDuplicateResult(
        rows.join(clusters, "vector", "left").select("row.*", *output_cols), recall
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return each distinct valid vector with its minimum ``id``, ``copies`` and unique ``node``."""
    has_unique_ids = rows.agg(count("*") == count_distinct("id")).first()[0]
    valid_rows = rows.filter(col("vector").isNotNull())
    nodes = valid_rows.groupBy("vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return nodes.withColumn("node", col("id") if has_unique_ids else xxhash64("vector"))


class _NeighbourGraph:
    """A k-NN graph, materialized as an edge table and a summary of each neighbour list."""

    def __init__(
        self,
        nodes: DataFrame,
        threshold: float,
        search: SearchConfig,
        workspace: Workspace,
    ):
        self._nodes = nodes
        self._threshold = threshold
        self._search = search
        self._workspace = workspace
        # Any hyperplane separates opposite vectors, so use none if those meet the threshold too.
        self._bits = (
            (nodes.count() // (SLICE_SIZE * 3 // 4)).bit_length()
            if threshold > -1
            else 0
        )
        required_tables = required_lsh_tables(
            self._bits, threshold, search.meeting_chance
        )
        self._tables = search.tables or max(required_tables, _MIN_TABLES)
        self._crowds = DenseClusters(nodes, threshold, workspace)
        self._edges: DataFrame | None = None
        self._lists = self._empty_lists(_NO_MIN_SIMILARITY)

    def descend(self, start: int) -> None:
        """Seed the neighbour lists from LSH buckets, then run NN-Descent until convergence."""
        for table_offset in range(0, self._tables, _TABLES_PER_STEP):
            n_tables = min(self._tables - table_offset, _TABLES_PER_STEP)
            seed = self._search.seed, start, table_offset
            buckets = self._workspace.store(
                assign_lsh_buckets(self._nodes, n_tables, self._bits, seed)
            )
            self._scout(buckets)
            self._step(buckets)
            self._workspace.drop(buckets)
        while self._step(self._neighbourhoods()):
            pass

    def groups(self) -> list[DataFrame]:
        """Split nodes into those outside and inside dense clusters, whose exact counts mask misses."""
        members = self._crowds.members
        return [
            self._nodes.join(members, "node", how) for how in ("left_anti", "left_semi")
        ]

    def link_counts(self) -> DataFrame:
        """Count each node's ``linked_nodes`` and the ``linked_rows`` they represent."""
        neighbour_copies = self._nodes.select(col("node").alias("neighbour"), "copies")
        edge_counts = (
            self._links()
            .join(neighbour_copies, "neighbour")
            .select("node", lit(1), "copies")
        )
        sums = (F.sum(name).alias(name) for name in ("linked_nodes", "linked_rows"))
        return self._crowds.link_counts().union(edge_counts).groupBy("node").agg(*sums)

    def connections(self) -> DataFrame:
        """Return (``node``, ``neighbour``) edges that span each connected component."""
        return self._links().union(self._crowds.members["node", "crowd"])

    def _links(self) -> DataFrame:
        """Return the edges that meet the threshold, in both directions."""
        links = self._edges.filter(col("cosine") >= self._threshold)
        return (
            links.select("node", "neighbour")
            .union(links.select("neighbour", "node"))
            .distinct()
        )

    def _empty_lists(self, floor: float) -> DataFrame:
        width = lit(self._search.neighbours).cast("long")
        return self._nodes.withColumns({"width": width, "floor": lit(floor)})

    def _offers(self, buckets: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
        return generate_candidates(
            self._crowds.named(buckets, "node", "party"),
            neighbour_lists,
            self._threshold,
        )

    def _scout(self, buckets: DataFrame) -> None:
        """Detect dense clusters within slices of large buckets before comparing across slices."""
        if not (slices := split_large_buckets(buckets)).isEmpty():
            candidates = self._offers(slices, self._empty_lists(self._threshold))
            links = self._workspace.store(candidates["node", "neighbour"].distinct())
            self._crowds.gather(links, self._search.crowd_links)
            self._workspace.drop(links)

    def _step(self, buckets: DataFrame) -> bool:
        """Update the neighbour lists and dense clusters; return whether to iterate again."""
        self._absorb(buckets)
        search = self._search
        has_new_link = col("gained")
        n_saturated, n_updated, n_linked, n_dense = self._lists.agg(
            count_if("is_saturated"),
            count_if(has_new_link),
            count_if(col("n_links") > 0),
            count_if(has_new_link & (col("n_links") >= search.crowd_links)),
        ).first()
        links = self._edges.filter(col("cosine") >= self._threshold)
        # The next iteration removes intra-cluster links from the neighbour lists.
        if n_dense and self._crowds.gather(links, search.crowd_links):
            return True
        return n_saturated > 0 or n_updated > search.tolerance * n_linked

    def _neighbourhoods(self) -> DataFrame:
        """Bucket each node's neighbours by that node's dense cluster or minimum linked node.

        Near-duplicates have the same neighbours, so sharing a bucket avoids redundant comparisons.
        """
        forward = self._edges.select("node", "neighbour", "is_new")
        edges = forward.union(forward.select("neighbour", "node", "is_new"))
        assignments = self._crowds.named(self._lists, "node", "crowd")
        assignments = assignments.select(
            "node", coalesce("crowd", "hub").alias("pool"), "is_saturated"
        )
        members = (
            edges.join(assignments, "node")
            .select("neighbour", "pool", "is_new")
            .union(assignments)
        )
        buckets = members.groupBy("pool", col("neighbour").alias("node"))
        return buckets.agg(bool_or("is_new").alias("is_new"))

    def _absorb(self, buckets: DataFrame) -> None:
        """Compare vectors within buckets and keep each node's links and top-k neighbours."""
        stale_dfs = [] if self._edges is None else [self._edges, self._lists]
        candidates = self._offers(buckets, self._lists).withColumn("is_new", lit(True))
        if stale_dfs:
            existing_edges = self._crowds.edges_outside(self._edges)
            candidates = candidates.union(
                existing_edges.withColumn("is_new", lit(False))
            )
        merged = candidates.repartition("node").groupBy("node", "neighbour")
        merged = merged.agg(
            F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new")
        )
        similarity_window = Window.partitionBy("node").orderBy(
            desc("cosine"), "neighbour"
        )
        ranked = merged.withColumn("rank", row_number().over(similarity_window))
        should_keep = (col("rank") <= self._search.neighbours) | (
            col("cosine") >= self._threshold
        )
        self._edges = self._workspace.store(ranked.filter(should_keep).drop("rank"))
        self._lists = self._workspace.store(self._summaries())
        self._workspace.drop(*stale_dfs)

    def _summaries(self) -> DataFrame:
        """Compute each node's neighbour list size and minimum similarity for the next iteration."""
        is_link = col("cosine") >= self._threshold
        edge_stats = self._edges.groupBy("node").agg(
            count_if(is_link).alias("n_links"),
            bool_or(is_link & col("is_new")).alias("gained"),
            F.min(when(is_link, col("neighbour"))).alias("least_link"),
            when(count("*") >= self._search.neighbours, F.min("cosine")).alias("worst"),
        )
        neighbour_lists = self._lists.select("node", "vector", "width").join(
            edge_stats, "node", "left"
        )
        is_saturated = coalesce(col("n_links") >= col("width"), lit(False))
        expanded_width = when(is_saturated, self._search.growth * col("n_links"))
        retained_width = when(col("n_links") >= self._search.neighbours, col("width"))
        return neighbour_lists.select(
            "node",
            "vector",
            "n_links",
            "gained",
            is_saturated.alias("is_saturated"),
            coalesce(
                expanded_width, retained_width, lit(self._search.neighbours)
            ).alias("width"),
            least(
                coalesce("worst", lit(_NO_MIN_SIMILARITY)), lit(self._threshold)
            ).alias("floor"),
            least("node", "least_link").alias("hub"),
        )


def _estimate_recall(
    group: DataFrame,
    nodes: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    search: SearchConfig,
    start: int,
) -> float | None:
    """Return the mean recall of probes sampled from ``group``, or None if it has no true links."""
    n_batches = math.ceil(group.count() / search.probes)
    batch_id = pmod(xxhash64("node", lit(search.seed + start)), lit(n_batches))
    recall = least(coalesce("linked_nodes", lit(0)) / col("due"), lit(1.0))
    next_batch, n_linked, recall_sum = 0, 0, 0.0
    while next_batch < n_batches and n_linked < search.linked_probes:
        end_batch = next_batch + min(next_batch + 1, _BATCHES_PER_SCAN)
        ground_truth = _count_exact_links(
            group.filter(batch_id.between(next_batch, end_batch - 1)), nodes, threshold
        )
        scan_count, scan_sum = (
            ground_truth.join(link_counts, "node", "left")
            .agg(count("*"), F.sum(recall))
            .first()
        )
        next_batch = end_batch
        n_linked = n_linked + scan_count
        recall_sum = recall_sum + (scan_sum or 0)
    return recall_sum / n_linked if n_linked else None


def _count_exact_links(
    probes: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Count each probe's true links (``due``) by brute force, omitting probes that have none."""
    probes_bc = nodes.sparkSession.sparkContext.broadcast(
        probes["node", "vector"].toArrow()
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_ids = probes_bc.value["node"].to_numpy()
        probes_by_dim = {
            group[1].shape[1]: group
            for group in iter_matrices_by_dimension(probes_bc.value["vector"])
        }
        counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            for rows, matrix in iter_matrices_by_dimension(batch["vector"]):
                probe_rows, queries = probes_by_dim.get(
                    matrix.shape[1], (rows[:0], matrix[:0])
                )
                node_ids = batch["node"].to_numpy()[rows]
                blocks = _block_slices(
                    len(probe_rows), _PROBES_PER_BLOCK
                ), _block_slices(len(rows), SLICE_SIZE)
                for probe_block, node_block in itertools.product(*blocks):
                    is_not_self = np.not_equal.outer(
                        probe_ids[probe_rows[probe_block]], node_ids[node_block]
                    )
                    is_similar = (
                        pairwise_cosine_similarity(
                            queries[probe_block], matrix[node_block]
                        )
                        >= threshold
                    )
                    counts[probe_rows[probe_block]] += (is_not_self & is_similar).sum(
                        axis=1
                    )
        yield pa.record_batch(
            {"node": probe_ids[counts > 0], "due": counts[counts > 0]}
        )

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_true_links, "node long, due long"
    )
    return partial_counts.groupBy("node").agg(F.sum("due").alias("due"))


def _block_slices(length: int, size: int) -> list[slice]:
    return [slice(offset, offset + size) for offset in range(0, length, size)]


def _compute_clusters(
    nodes: DataFrame, edges: DataFrame, link_counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each linked vector with its link count and its connected component's ``root`` id."""
    labelled_nodes = nodes.select(
        "node", "vector", "copies", struct("id", "node").alias("name")
    )
    labels = labelled_nodes["node", "name"]
    pairs = edges.join(labels.toDF("neighbour", "other"), "neighbour").join(
        labels, "node"
    )
    roots = connected_components(pairs.select("name", "other"), workspace)
    roots = roots.withColumnRenamed("node", "name")
    clusters = (
        labelled_nodes.join(link_counts, "node", "left")
        .join(roots, "name", "left")
        .select(
            "vector",
            (col("copies") - 1 + coalesce("linked_rows", lit(0))).alias("n_links"),
            coalesce("root", "name")["id"].alias("root"),
        )
    )
    return clusters.filter(col("n_links") > 0)
