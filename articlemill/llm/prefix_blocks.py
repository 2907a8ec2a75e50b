"""Partition groups of sets into bounded-size blocks and generate candidate block pairs to join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from articlemill.llm.frames import aggregate_for_skew_join

#: Target block size in shingles. Each member also adds a fixed overhead.
BLOCK_LOAD = 1 << 18
_MEMBER_OVERHEAD = 1 << 10


def _estimate_load() -> Column:
    return F.sum(col("n_shared") + _MEMBER_OVERHEAD)


def with_families(sets: DataFrame) -> DataFrame:
    """Return sets that may have a match, with a blocking key (``family``) and random key (``lot``).

    A group's family is its most frequent prefix shingle, which co-locates near-duplicates. Its
    members share one random key, which is salted if the group is large enough to need splitting.
    """
    groups = sets.groupBy("group_digest", "prefix").agg(
        count("*").alias("members"), _estimate_load().alias("load")
    )
    postings = groups.withColumn("shingle", explode("prefix"))
    shingle_counts = aggregate_for_skew_join(
        postings, "shingle", F.sum("members").alias("holders")
    )
    group_families = (
        postings.join(shingle_counts.filter(col("holders") > 1), "shingle")
        .groupBy("group_digest", "load")
        .agg(F.max(struct("holders", "shingle"))["shingle"].alias("family"))
    )
    salt = pmod(xxhash64("set_digest"), ceil(col("load") / (BLOCK_LOAD // 8)))
    return sets.join(group_families, "group_digest").select(
        *("node", "copies", "size", "n_shared", "prefix", "family"),
        xxhash64("group_digest", salt).alias("lot"),
        lit(False).alias("is_connected"),
    )


def with_blocks(members: DataFrame) -> DataFrame:
    """Split each family into ``blocks``, assigning members a ``slot`` and ``block`` by ``lot``."""
    block_counts = aggregate_for_skew_join(
        members, "family", ceil(_estimate_load() / BLOCK_LOAD).alias("blocks")
    )
    members = members.drop("blocks").join(block_counts, "family")
    with_slots = members.withColumn("slot", pmod("lot", "blocks"))
    return with_slots.withColumn("block", xxhash64("family", "slot"))


def with_connected_families(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Give each known component larger than a block its own family, flagged ``is_connected``."""
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_flags = aggregate_for_skew_join(
        with_roots, "root", (_estimate_load() > BLOCK_LOAD).alias("is_connected")
    )
    family = when(col("is_connected"), xxhash64("root")).otherwise(col("family"))
    return (
        with_roots.drop("is_connected")
        .join(component_flags, "root")
        .withColumn("family", family)
        .drop("root")
    )


def spanning_tree_pairs(members: DataFrame) -> DataFrame:
    """Return up to two pairs per block, enough to connect a family of near-duplicates."""
    slots = members.select("family", "slot", "block").distinct()
    parent_blocks = array(
        *(xxhash64("family", floor(col("slot") / arity)) for arity in (2, 3))
    )
    return _distinct_unordered_pairs(slots.select("block", explode(parent_blocks)))


def candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all block pairs that may contain a match, except those within a connected family.

    Each block is paired with itself, and with others by prefix and positional filtering: a shared
    prefix shingle can be a match's first common shingle only if both sets have enough shingles
    remaining after it. The blocks of a connected family are indexed as a single unit.
    """
    num = threshold.numerator
    denom = threshold.denominator
    unit_id = (
        when(col("is_connected"), col("family")).otherwise(col("block")).alias("party")
    )
    n_remaining = col("n_shared") - col("pos")
    postings = (
        members.select(
            unit_id, "size", "n_shared", posexplode("prefix").alias("pos", "shingle")
        )
        .groupBy("shingle", "party")
        .agg(
            F.min("size").alias("least"),
            F.max(n_remaining).alias("left_over"),
            bool_or((denom + num) * n_remaining >= 2 * num * col("size")).alias(
                "early"
            ),
        )
    )
    smaller = postings.filter("early").alias("a")
    larger = postings.alias("b")
    max_overlap = least("a.left_over", "b.left_over")
    candidates = smaller.join(larger, "shingle").filter(
        (col("a.party") != col("b.party"))
        & ((denom + num) * max_overlap >= num * (col("a.least") + col("b.least")))
    )
    pairs = _distinct_unordered_pairs(candidates.select("a.party", "b.party"))
    connected_blocks = (
        members.filter("is_connected").select("family", "block").distinct()
    )
    for side in pairs.columns:
        joined = pairs.join(connected_blocks.toDF(side, "block"), side, "left")
        pairs = joined.withColumn(side, coalesce("block", side)).drop("block")
    return _distinct_unordered_pairs(
        pairs.union(members.filter(~col("is_connected")).select("block", "block"))
    )


def _distinct_unordered_pairs(pairs: DataFrame) -> DataFrame:
    """Normalize pairs to (``low``, ``high``) order and deduplicate them."""
    ordered_cols = least("a", "b").alias("low"), greatest("a", "b").alias("high")
    return pairs.toDF("a", "b").select(*ordered_cols).distinct()
