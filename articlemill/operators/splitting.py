"""Train, validation and test splits with disjoint article ids.

Every split is deterministic given the rows and a seed. Exact sizes come from cutoffs in a random
ordering (see ``cuts``), so articles are labelled without a global sort.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, coalesce, col, get, lit, when

from articlemill.functions.hashing import (
    DEFAULT_SEED,
    is_in_sample_fraction,
    random_key,
)
from articlemill.operators.cuts import Cut, random_order
from articlemill.operators.joins import exclude_ids, skew_aware_left_join
from articlemill.operators.numbering import number_duplicate_rows
from articlemill.operators.sampling import fraction_to_row_count
from articlemill.runtime.scratch import checkpoint
from articlemill.schemas import TEST, TRAIN, VAL, VALIDATION, WORKING_SPLITS

#: Label for rows excluded from all splits.
DROPPED = "dropped"


@dataclass(frozen=True)
class SplitRatios:
    """The training fraction, and the fraction of the remainder used for validation."""

    train: float = 0.8
    val_of_rest: float = 0.5


def with_released_split_names(rows: DataFrame, column: str = "split") -> DataFrame:
    """Replace ``val`` with ``validation``, leaving other values unchanged."""
    split = col(column)
    return rows.withColumn(column, when(split == VAL, VALIDATION).otherwise(split))


def _has_id() -> Column:
    return col("article_id").isNotNull()


def split_articles(
    articles: DataFrame, seed: int = DEFAULT_SEED, shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Add a ``split`` column with exact row counts for train and val.

    Ids are ordered randomly, keeping each id's rows together. If a cutoff falls within an id, its
    remaining rows are labelled ``dropped`` to prevent leakage into the next split. Rows with a null
    id are dropped too. Finding a cutoff reads only the id column, unless it falls within an id.
    """
    with_ids = articles.filter(_has_id())
    with random_order(with_ids, random_key(seed, "article_id")) as order:
        train_count = fraction_to_row_count(order.size, shares.train)
        train_id_cut = order.cut(train_count)
        offset = train_count + train_id_cut.surplus
        val_id_cut = order.cut(
            offset + fraction_to_row_count(order.size - offset, shares.val_of_rest)
        )

    train, val = (
        _refine_cut_within_id(with_ids, cut, seed) for cut in (train_id_cut, val_id_cut)
    )
    id_split = (
        when(train_id_cut.reached, TRAIN).when(val_id_cut.reached, VAL).otherwise(TEST)
    )
    return _label(articles, id_split, train, val)


def _refine_cut_within_id(articles: DataFrame, id_cut: Cut, seed: int) -> Cut:
    """Refine a cutoff that falls within an id by randomly ordering that id's rows."""
    if not id_cut.surplus:
        return id_cut
    with random_order(
        articles.filter(id_cut.tied), random_key(seed, *articles.columns)
    ) as order:
        return id_cut.narrowed(order.cut(id_cut.tied_taken))


def _label(articles: DataFrame, id_split: Column, train: Cut, val: Cut) -> DataFrame:
    """Label each row with its id's split, or ``dropped`` if it has no id or is past the cutoff."""
    split = col("split")
    labelled = articles.withColumn(
        "split", when(_has_id(), id_split).otherwise(DROPPED)
    )
    train, val = train.among(split == TRAIN), val.among(split == VAL)
    flagged = labelled.withColumn(
        "_kept", train.reached | val.reached | (split == TEST)
    )
    if tie_conditions := [cut.tied for cut in (train, val) if cut.surplus]:
        is_tied = reduce(or_, tie_conditions)
        tie_limit = when(split == TRAIN, train.tied_taken).otherwise(val.tied_taken)
        duplicates = number_duplicate_rows(
            labelled.filter(is_tied), "_kept", by=["split"]
        )
        duplicates = duplicates.withColumn("_kept", col("_kept") <= tie_limit)
        flagged = flagged.filter(~is_tied).unionByName(duplicates)
    label = when(col("_kept"), split).otherwise(DROPPED)
    return flagged.withColumn("split", label).drop("_kept")


def split_articles_by_row(
    articles: DataFrame, seed: int = DEFAULT_SEED, shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Split like ``split_articles``, but randomly order individual rows instead of ids.

    An id is assigned to the split of its first row, and its rows in later splits are labelled
    ``dropped``. Ids with many rows therefore nearly always end up in train. Cutoffs are computed
    from ids and hashes alone, and only ids that span a cutoff are joined back to the articles.
    """
    keyed = articles.withColumn("_key", random_key(seed, *articles.columns))
    row_keys = checkpoint(keyed.filter(_has_id()).select("article_id", "_key"))
    train, train_ids = _cut_leading_split(row_keys, shares.train, TRAIN)
    heldout = exclude_ids(row_keys.filter(~train.reached), train_ids)
    val, val_ids = _cut_leading_split(heldout, shares.val_of_rest, VAL)

    row_split = when(train.reached, TRAIN).when(val.reached, VAL).otherwise(TEST)
    with_id_split = skew_aware_left_join(keyed, train_ids.union(val_ids), "article_id")
    labelled = _label(with_id_split, coalesce("_home", row_split), train, val)
    return labelled.select(*articles.drop("split").columns, "split")


def _cut_leading_split(
    row_keys: DataFrame, fraction: float, split: str
) -> tuple[Cut, DataFrame]:
    """Return the leading split's cutoff and the ids spanning it, with ``split`` in ``_home``."""
    with random_order(row_keys, col("_key")) as order:
        cut = order.cut(fraction_to_row_count(order.size, fraction))
    spans_cut = bool_or(cut.reached) & bool_or(~cut.reached)
    spanning_ids = (
        row_keys.groupBy("article_id").agg(spans_cut.alias("divided")).filter("divided")
    )
    return cut, checkpoint(spanning_ids.select("article_id", lit(split).alias("_home")))


def exact_id_split(
    ids: DataFrame, seed: int = DEFAULT_SEED, shares: SplitRatios = SplitRatios()
) -> Column:
    """Return an expression on ``article_id`` that splits the given distinct ids in exact ratios.

    It can label any table containing these ids, so applying the split needs no join.
    """
    with random_order(ids, random_key(seed, "article_id")) as order:
        train_count = fraction_to_row_count(order.size, shares.train)
        train = order.cut(train_count)
        val = order.cut(
            train_count
            + fraction_to_row_count(order.size - train_count, shares.val_of_rest)
        )
    if train.surplus or val.surplus:
        # Two ids have a 64-bit hash collision at a cutoff. Retry with another seed.
        return exact_id_split(ids.select("article_id").distinct(), seed + 1, shares)
    return when(train.reached, TRAIN).when(val.reached, VAL).otherwise(TEST)


def stable_id_split(
    seed: int = DEFAULT_SEED, shares: SplitRatios = SplitRatios()
) -> Column:
    """Split by a hash of ``article_id``: sizes are approximate, but assignments never change."""
    key = random_key(seed, "article_id")
    train_val_fraction = shares.train + (1 - shares.train) * shares.val_of_rest
    return (
        when(is_in_sample_fraction(key, shares.train), TRAIN)
        .when(is_in_sample_fraction(key, train_val_fraction), VAL)
        .otherwise(TEST)
    )


def assign_new_ids(
    articles: DataFrame,
    released: DataFrame,
    assigned: DataFrame,
    seed: int = DEFAULT_SEED,
    shares: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Return one split assignment per id in ``articles`` or ``released`` but not in ``assigned``.

    A released id keeps its split, also returned as ``old_split``; if it was released in several,
    the precedence is train, val, test. The remaining ids are split in exact ratios.
    """
    # ``place`` is each occurrence's priority: 0 if assigned, 1 to 3 if released, otherwise null.
    splits = lit(list(WORKING_SPLITS))
    priorities = released.select(
        "article_id", array_position(splits, col("split")).alias("place")
    )
    all_ids = (
        priorities.filter(col("place") > 0)
        .unionByName(assigned.select("article_id", lit(0).alias("place")))
        .unionByName(articles.select("article_id"), allowMissingColumns=True)
    )
    distinct_ids = (
        all_ids.filter(_has_id())
        .groupBy("article_id")
        .agg(F.min("place").alias("place"))
    )
    old_split = get(splits, col("place").cast("int") - 1).alias("old_split")
    unassigned = distinct_ids.filter(~col("place").eqNullSafe(0))
    pending = checkpoint(unassigned.select("article_id", old_split))
    new_split = exact_id_split(pending.filter(col("old_split").isNull()), seed, shares)
    return pending.withColumn("split", coalesce("old_split", new_split))
