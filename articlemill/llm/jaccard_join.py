"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

Two sufficiently similar sets share a shingle in their prefixes, i.e. their rarest shingles. Sets
with the same size and prefix form a group; group pairs are filtered, and only those that pass are
expanded into member pairs and verified (Bouros et al., VLDB 2012).

Identical sets are deduplicated into one weighted set. Related groups are packed into blocks of
bounded size, and each task joins two blocks. It returns one row per member rather than per pair,
so a large near-duplicate cluster is spread over many tasks and its pairs are counted without being
materialized.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from articlemill.llm import prefix_blocks as blocks
from articlemill.llm.arrays import parent_indices
from articlemill.llm.components import connected_components, local_components
from articlemill.llm.frames import MAX_ID, Corpus, Workspace, store
from articlemill.llm.shingles import compute_signatures
from articlemill.llm.texts import flatten

_KEY_COLUMNS = ["id", "variant"]
_NODE_TYPE = "struct<id: long, variant: long>"
_VERIFIED_SCHEMA = f"node {_NODE_TYPE}, root {_NODE_TYPE}, n_links long"

#: For families with up to this many blocks, an all-pairs join is fastest.
_FEW_BLOCKS = 8

#: Number of shingles compared per matrix multiplication.
_CHUNK_SIZE = 4096


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, ASCII-lowercased and compared by 64-bit hash. A text
    with fewer words forms a single shingle. The threshold is checked with integer arithmetic, so
    pairs exactly at the threshold are linked.

    Adds these columns, replacing any with the same names; other columns pass through:

    * ``n_shingles``: the size of the document's shingle set
    * ``n_links``: the number of other rows directly linked to it. This requires comparing all
      pairs in a near-duplicate cluster; without ``count_links`` a cluster takes linear time.
    * ``component_id``: the smallest id in its connected component, including its own

    All rows are returned. Null text or text without words has no shingles and no links, and text
    is never truncated. Duplicate rows are linked like any other copies; a shared id alone creates
    no link. Null ids sort last. Empty input produces empty output.
    """
    corpus = Corpus.of(docs)
    new_columns = ["n_shingles", *["n_links"] * count_links, "component_id"]
    root_id = col("root.id")
    component_id = when(root_id == MAX_ID, col("row.doc_id").cast("long")).otherwise(
        root_id
    )
    clustered = corpus.beside(
        _compute_clusters(corpus, width, threshold, count_links), new_columns
    )
    return clustered.withColumn("component_id", component_id).select(
        "row.*", *new_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster found by ``cluster_near_duplicates``.

    Rows are returned unchanged. Rows without words belong to no cluster and are all kept.
    """
    corpus = Corpus.of(docs)
    clustered = corpus.beside(
        _compute_clusters(corpus, width, threshold, count_links=False), []
    )
    roots = clustered.filter(col("root") == struct(*_KEY_COLUMNS))
    if corpus.has_unique_ids:
        return roots.select("row.*")
    has_words = col("n_shingles") > 0
    min_row = min_by("row", to_json("row")).alias("row")
    deduplicated = roots.filter(has_words).groupBy(*_KEY_COLUMNS).agg(min_row)
    return (
        deduplicated.select("row")
        .union(roots.filter(~has_words).select("row"))
        .select("row.*")
    )


def _compute_clusters(
    corpus: Corpus, width: int, min_similarity: float, count_links: bool
) -> DataFrame:
    """Return ``n_shingles``, the component's ``root`` key and optionally ``n_links`` per key."""
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "the width must be at least 1, and the threshold above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    with Workspace(corpus.docs.sparkSession) as workspace:
        signatures = workspace.store(compute_signatures(corpus, width, threshold))
        signatures = signatures.withColumn("node", struct(*_KEY_COLUMNS))
        candidates = signatures.filter(col("n_shared") > 0)
        sets = workspace.store(
            candidates.groupBy(
                "set_digest", "group_digest", "size", "n_shared", "prefix"
            ).agg(F.min("node").alias("node"), F.sum("rows").alias("copies"))
        )
        verified = _join_similar_sets(
            sets, candidates, threshold, count_links, workspace
        )

        roots = connected_components(verified.select("node", "root"), workspace)
        link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        set_clusters = (
            sets.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .select(
                "set_digest",
                (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
                coalesce("root", "node").alias("root"),
            )
        )
        n_duplicate_rows = when(col("size") > 0, col("rows") - 1).otherwise(0)
        clusters = signatures.join(set_clusters, "set_digest", "left").select(
            *_KEY_COLUMNS,
            col("size").alias("n_shingles"),
            coalesce("n_links", n_duplicate_rows).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        return store(clusters if count_links else clusters.drop("n_links"))


def _join_similar_sets(
    sets: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    count_links: bool,
    workspace: Workspace,
) -> DataFrame:
    """Run ``_join_tile`` on all candidate block pairs.

    Unless ``count_links`` is set, large families are first connected through a few pairs, and
    sets that are already connected are not compared further.
    """
    signatures = candidates.select(
        "node", "group_digest", "size", "n_shared", "prefix", "shared"
    )

    def join_blocks(members: DataFrame, pairs: DataFrame) -> DataFrame:
        pair_blocks = pairs.withColumn(
            "block", explode(array_distinct(array("low", "high")))
        )
        tile_members = members.select("block", "node", "copies").join(
            pair_blocks, "block"
        )
        tiles = tile_members.join(signatures, "node").groupBy("low", "high")
        return workspace.store(
            tiles.applyInArrow(lambda t: _join_tile(t, threshold), _VERIFIED_SCHEMA)
        )

    members = workspace.store(blocks.with_blocks(blocks.with_families(sets)))
    large_families = members.filter(col("blocks") > _FEW_BLOCKS)
    if count_links or large_families.isEmpty():
        return join_blocks(members, blocks.candidate_pairs(members, threshold))
    initial_links = join_blocks(
        large_families, blocks.spanning_tree_pairs(large_families)
    )
    roots = connected_components(initial_links.select("node", "root"), workspace)
    members = workspace.store(
        blocks.with_blocks(blocks.with_connected_families(members, roots))
    )
    return initial_links.union(
        join_blocks(members, blocks.candidate_pairs(members, threshold))
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Filter the group pairs of two blocks, then expand them and verify their members."""
    nodes = tile["node"].combine_chunks()
    order = np.lexsort(
        (nodes.field("variant").to_numpy(), nodes.field("id").to_numpy())
    )
    tile = tile.take(order).combine_chunks().to_batches()[0]
    block_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "size", "copies")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )

    def meets_threshold(
        overlaps: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        union_sizes = np.add.outer(sizes[a], sizes[b]) - overlaps
        return threshold.denominator * overlaps >= threshold.numerator * union_sizes

    group_ids = tile["group_digest"].dictionary_encode().indices.to_numpy()
    representatives = np.unique(group_ids, return_index=True)[1]
    prefixes = tile["prefix"].take(representatives)
    n_shared = tile["n_shared"].to_numpy()[representatives]
    group_pairs = _intersection_sizes(prefixes, prefixes) > 0
    group_pairs &= meets_threshold(
        np.minimum.outer(n_shared, n_shared), representatives, representatives
    )

    candidates = group_pairs[np.ix_(group_ids[left], group_ids[right])]
    if tile["low"][0] == tile["high"][0]:
        candidates = np.triu(candidates, 1)
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[np.ix_(rows, columns)]
    overlaps = _intersection_sizes(
        tile["shared"].take(left), tile["shared"].take(right)
    )
    rows, columns = np.nonzero(candidates & meets_threshold(overlaps, left, right))

    src, dst = left[rows], right[columns]
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": tile["node"].take(linked),
            "root": tile["node"].take(local_components(len(tile), src, dst)[linked]),
            "n_links": n_links[linked].astype(np.int64),
        }
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets."""
    sides = flatten(left), flatten(right)
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(common), _CHUNK_SIZE):
        a, b = (
            _incidence_matrix(*side, common[offset : offset + _CHUNK_SIZE])
            for side in sides
        )
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    shingles: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    columns = vocabulary.searchsorted(shingles)
    in_vocabulary = vocabulary.take(columns, mode="clip") == shingles
    matrix = np.zeros((len(sizes), len(vocabulary)), np.float32)
    matrix[parent_indices(sizes)[in_vocabulary], columns[in_vocabulary]] = 1
    return matrix
