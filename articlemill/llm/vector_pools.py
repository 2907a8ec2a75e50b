"""Compare vectors within buckets (the ``pool`` column): LSH buckets first, then neighbourhoods."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from articlemill.llm.arrays import lengths_to_offsets, concat_ranges, find_runs, mix64
from articlemill.llm.components import local_components
from articlemill.llm.frames import aggregate_for_skew_join
from articlemill.llm.texts import flatten

#: Larger buckets are split into slices of about this many vectors, and a task compares two slices.
SLICE_SIZE = 384

#: Up to this many slices per bucket, detecting dense clusters before comparing all slice pairs
#: is not worth the cost.
_FEW_SLICES = 4

_CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"
_LINK_COUNT_SCHEMA = "node long, linked_nodes long, linked_rows long"

_Columns = dict[str, np.ndarray]


def iter_matrices_by_dimension(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group a column's vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps squared
    norms from overflowing or underflowing.
    """
    values, lengths = flatten(column)
    offsets = lengths_to_offsets(lengths)
    for dim in np.unique(lengths):
        rows = np.flatnonzero(lengths == dim)
        matrix = (
            values[concat_ranges(offsets[rows], lengths[rows])]
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def pairwise_cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each row of ``a`` and each row of ``b``."""
    sq_norm_products = np.multiply.outer(np.vecdot(a, a), np.vecdot(b, b))
    return a @ b.T / np.sqrt(sq_norm_products, out=sq_norm_products)


def required_lsh_tables(n_bits: int, cosine: float, min_recall: float) -> int:
    """Return the number of LSH tables needed to reach ``min_recall`` for pairs at this cosine.

    A random hyperplane separates two vectors with probability angle / pi (Charikar, STOC 2002).
    """
    collision_prob = (1 - math.acos(np.clip(cosine, -1, 1)) / math.pi) ** n_bits
    return (
        1
        if collision_prob >= min_recall
        else math.ceil(math.log1p(-min_recall) / math.log1p(-collision_prob))
    )


def assign_lsh_buckets(
    nodes: DataFrame, n_tables: int, n_bits: int, seed: tuple[int, ...]
) -> DataFrame:
    """Assign each ``node`` to one bucket (``pool``) per table using random-hyperplane LSH."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in iter_matrices_by_dimension(batch["vector"]):
                rng = np.random.default_rng([*seed, matrix.shape[1]])
                for _ in range(n_tables):
                    sign_bits = (
                        matrix @ rng.standard_normal((matrix.shape[1], n_bits)) > 0
                    )
                    bucket_ids = mix64(
                        sign_bits @ (1 << np.arange(n_bits)) ^ rng.integers(1 << 62)
                    )
                    node_ids = batch["node"].take(rows)
                    yield pa.record_batch(
                        {"pool": bucket_ids.view(np.int64), "node": node_ids}
                    )

    buckets = nodes.select("node", "vector").mapInArrow(
        assign_buckets, "pool long, node long"
    )
    return buckets.withColumn("is_new", lit(True))


def split_large_buckets(buckets: DataFrame) -> DataFrame:
    """Select buckets large enough to hold a dense cluster and make each slice its own bucket."""
    slice_counts = aggregate_for_skew_join(
        buckets, "pool", ceil(count("*") / SLICE_SIZE).alias("slices")
    )
    large_buckets = buckets.join(
        slice_counts.filter(col("slices") > _FEW_SLICES), "pool"
    )
    slice_id = pmod(xxhash64("pool", "node"), "slices")
    return large_buckets.withColumn("pool", xxhash64("pool", slice_id)).drop("slices")


def generate_candidates(
    buckets: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs (node, neighbour, cosine) from each bucket that has a new member.

    For each slice pair, a node gets its ``width`` nearest neighbours with a similarity of at least
    its ``floor``, plus any links needed to preserve that slice pair's connected components.
    Pairs within the same exclusion group (``party``) are skipped.
    """
    tiles = _assign_tiles(buckets, nodes.select("node", "vector", "width", "floor"))
    return tiles.mapInArrow(
        partial(_map_tiles, partial(_offers, threshold)), _CANDIDATE_SCHEMA
    )


def count_links(buckets: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts that sum to the number of links each node has in its bucket.

    Links within the node's exclusion group (``party``) are not counted.
    """
    tiles = _assign_tiles(
        buckets.withColumn("is_new", lit(True)), nodes["node", "vector", "copies"]
    )
    return tiles.mapInArrow(
        partial(_map_tiles, partial(_link_counts, threshold)), _LINK_COUNT_SCHEMA
    )


def _assign_tiles(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate bucket members into one ``tile`` per slice pair that must be compared.

    If a bucket's largest exclusion group (``party``) fills a slice, the last slices are reserved
    for it and are not compared with each other. Whatever its size, that group then costs only its
    comparisons with the rest of the bucket.
    """
    size, group = col("size"), col("party")
    group_stats = buckets.groupBy("pool", "party").agg(
        count("*").alias("size"), bool_or("is_new").alias("due")
    )
    largest_group = F.max(
        when(group.isNotNull() & (size >= SLICE_SIZE), struct(size, group))
    )
    reserved_size = coalesce(largest_group["size"], lit(0))
    layouts = aggregate_for_skew_join(
        group_stats,
        "pool",
        (bool_or("due") & (F.sum(size) > greatest(reserved_size, lit(1)))).alias("due"),
        largest_group["party"].alias("largest"),
        ceil((F.sum(size) - reserved_size) / SLICE_SIZE).alias("mixed"),
        ceil(reserved_size / SLICE_SIZE).alias("reserved"),
    )
    node_hash = xxhash64("pool", "node")
    n_mixed = col("mixed")
    n_reserved = col("reserved")
    is_reserved = group == col("largest")
    slice_id = when(is_reserved, n_mixed + pmod(node_hash, n_reserved)).otherwise(
        pmod(node_hash, n_mixed)
    )
    n_paired_slices = when(is_reserved, n_mixed).otherwise(n_mixed + n_reserved)
    paired_slice_id = explode(sequence(lit(0), n_paired_slices - 1))
    assignments = buckets.join(layouts.filter("due"), "pool").select(
        "pool", "node", "party", slice_id.alias("own"), paired_slice_id.alias("other")
    )
    assignments = assignments.select(
        xxhash64("pool", least("own", "other"), greatest("own", "other")).alias("tile"),
        signum(col("own") - col("other")).cast("int").alias("side"),
        "node",
        "party",
    )
    tiles = assignments.join(nodes, "node")
    return tiles.repartition("tile").sortWithinPartitions("tile", "side", "node")


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = find_runs(batch["tile"].to_numpy())[0][-1]
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _map_tiles(
    function: Callable[[np.ndarray, _Columns], _Columns],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``function`` to each tile's similarity matrix and columns; excluded pairs are -inf."""
    for batch in _align_batches_to_tiles(batches):
        # Renumber exclusion groups from 0 and give each ungrouped node a unique negative id.
        group_ids = batch["party"].dictionary_encode().indices
        columns = {"party": pc.coalesce(group_ids, ~np.arange(len(batch))).to_numpy()}
        for name in set(batch.schema.names) - {"party", "vector"}:
            columns[name] = batch[name].to_numpy()
        for rows, matrix in iter_matrices_by_dimension(batch["vector"]):
            results = []
            for start, size in zip(*find_runs(columns["tile"][rows])):
                span = slice(start, start + size)
                tile = {name: column[rows[span]] for name, column in columns.items()}
                similarity = pairwise_cosine_similarity(matrix[span], matrix[span])
                similarity[np.equal.outer(tile["party"], tile["party"])] = -np.inf
                if tile["side"][0]:
                    similarity[np.equal.outer(tile["side"], tile["side"])] = -np.inf
                results.append(function(similarity, tile))
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )


def _offers(threshold: float, similarity: np.ndarray, tile: _Columns) -> _Columns:
    rows, cols = _select_candidates(
        similarity, tile["width"], tile["floor"], threshold
    ).nonzero()
    return {
        "node": tile["node"][rows],
        "neighbour": tile["node"][cols],
        "cosine": similarity[rows, cols],
    }


def _link_counts(threshold: float, similarity: np.ndarray, tile: _Columns) -> _Columns:
    links = similarity >= threshold
    counts = {"linked_nodes": links.sum(axis=1), "linked_rows": links @ tile["copies"]}
    return {"node": tile["node"], **counts}


def _select_candidates(
    similarity: np.ndarray,
    top_k: np.ndarray,
    min_similarities: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of each row's top-k candidates plus links needed to preserve connectivity."""
    selected = similarity >= min_similarities[:, None]
    exceeds_k = selected.sum(axis=1) > top_k
    if not exceeds_k.any():
        return selected
    for k in np.unique(top_k[exceeds_k]):
        rows = np.flatnonzero(exceeds_k & (top_k == k))
        selected[rows] = False
        selected[rows[:, None], similarity[rows].argpartition(-k, axis=1)[:, -k:]] = (
            True
        )
    links = similarity >= threshold
    while (links & ~selected).any():
        roots = local_components(len(links), *(selected & links).nonzero())
        cross_component_links = links & np.not_equal.outer(roots, roots)
        rows = np.flatnonzero(cross_component_links.any(axis=1))
        if not len(rows):
            break
        selected[rows, cross_component_links[rows].argmax(axis=1)] = True
    return selected
