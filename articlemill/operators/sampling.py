"""Deterministic shuffling and exact-size sampling.

The same rows and seed give the same result regardless of input order or partitioning.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from articlemill.functions.hashing import DEFAULT_SEED, KEY_BITS, random_key, row_hash
from articlemill.functions.vocabulary import LED, Vocabulary
from articlemill.operators import joins
from articlemill.operators.counting import count_column_name, with_token_counts
from articlemill.operators.cuts import RandomOrder, flag_before_cutoff, random_order
from articlemill.operators.numbering import (
    number_duplicate_rows,
    repeat_rows,
    with_row_number,
)
from articlemill.runtime.scratch import checkpoint


def fraction_to_row_count(total_rows: int, fraction: float) -> int:
    """Return ``fraction`` of ``total_rows`` without floating-point error, rounding half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    return round(total_rows * Fraction(str(fraction)))


def mark_fraction(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    output_column: str = "taken",
) -> DataFrame:
    """Flag exactly ``fraction`` of the rows at random, in two scans and without a shuffle.

    For the same seed, a smaller fraction flags a subset of the rows flagged by a larger one.
    """
    with random_order(df, random_key(seed, *df.columns)) as order:
        cutoff = order.cut(fraction_to_row_count(order.size, fraction))
    return flag_before_cutoff(df, cutoff, output_column)


def shuffle(
    df: DataFrame, seed: int = DEFAULT_SEED, output_column: str = "shuffle_no"
) -> DataFrame:
    """Number the rows from 1 to n in random order.

    Each duplicate gets its own number. Duplicates are collapsed to a count for the shuffle and
    expanded again across many tasks. All other rows are shuffled once, or twice if there are too
    many duplicate keys to broadcast.
    """
    keyed = df.withColumn("_key", row_hash(seed, df.columns))
    key_counts = checkpoint(keyed.groupBy("_key").count())
    is_unique = col("count") == 1
    if not (duplicate_keys := key_counts.filter(~is_unique)).isEmpty():
        flagged = joins.skew_aware_left_join(
            keyed, duplicate_keys.select("_key", lit(True).alias("_copy")), "_key"
        )
        unique_rows, duplicates = (
            flagged.filter(isnull("_copy") == flag) for flag in (True, False)
        )
        duplicates = number_duplicate_rows(
            duplicates.drop("_copy"), "_copy", by=["_key"]
        )
        expanded_counts = repeat_rows(duplicate_keys, "count").withColumn(
            "count", lit(1)
        )
        keyed = unique_rows.drop("_copy").unionByName(_with_copy_keys(duplicates))
        key_counts = key_counts.filter(is_unique).unionByName(
            _with_copy_keys(expanded_counts)
        )
    return with_row_number(keyed, key_counts, output_column).select(
        output_column, *df.columns
    )


def _with_copy_keys(duplicates: DataFrame) -> DataFrame:
    """Salt ``_key`` with the copy number so that each duplicate has its own key."""
    return duplicates.withColumn("_key", xxhash64("_key", "_copy")).drop("_copy")


def sample_rows(
    df: DataFrame, by: str, rows_per_draw: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one in ``rows_per_draw`` rows of each group, rounding up, without replacement.

    Returns each sampled row once, with the number of its copies that were ``drawn`` and the
    ``row_count`` of its group. ``by`` should be a low-cardinality column, such as the split: each
    group gets a cutoff on its row hashes, which a second scan then applies as a filter.

    Every full ``rows_per_draw`` copies of a row yield one draw. The remaining draws go to the
    lowest keys. Each key is first divided by the row's number of remaining copies, which weights
    its selection probability by that number.
    """
    keyed = df.withColumn("_row", row_hash(seed, df.columns))
    hash_counts = checkpoint(keyed.groupBy(by, "_row").agg(count("*").alias("_copies")))
    copy_count = coalesce("_copies", lit(1))
    remainder = copy_count % rows_per_draw
    non_negative_hash = shiftright("_row", 1) + 2 ** (KEY_BITS - 2)
    weighted_key = call_function("div", non_negative_hash, greatest(remainder, lit(1)))

    predicates = [lit(False)]
    row_count = lit(None)
    for group, group_size, group_remainder in (
        hash_counts.groupBy(by).agg(F.sum(copy_count), F.sum(remainder)).collect()
    ):
        in_group = col(by).eqNullSafe(group)
        predicates.append(
            _is_in_bottom_k(
                hash_counts,
                in_group & (remainder > 0),
                weighted_key,
                -(-group_remainder // rows_per_draw),
            )
        )
        row_count = when(in_group, group_size).otherwise(row_count)
    draw_count = floor(copy_count / rows_per_draw) + reduce(or_, predicates).cast("int")

    # Duplicates only lower a key, so an unsampled row stays unsampled when treated as unique.
    sampled_duplicates = hash_counts.filter(
        (col("_copies") > 1) & (draw_count > 0)
    ).drop(by)
    joined = joins.skew_aware_left_join(
        keyed, sampled_duplicates, "_row", joins.BROADCAST_BYTES
    )
    sample = (
        joined.withColumn("drawn", draw_count)
        .filter(col("drawn") > 0)
        .dropDuplicates([by, "_row"])
    )
    return sample.select(
        *df.columns, "drawn", row_count.cast("long").alias("row_count")
    )


def _is_in_bottom_k(
    hash_counts: DataFrame, is_candidate: Column, key: Column, k: int
) -> Column:
    """Return a predicate for the ``k`` candidates with the lowest ``key``, then ``_row``."""

    def find_cutoff(df: DataFrame, sort_key: Column, position: int):
        return RandomOrder(df.select(sort_key.alias("key")), sort_key).cut(position)

    cutoff = find_cutoff(hash_counts.filter(is_candidate), key, k).among(is_candidate)
    if cutoff.surplus:
        cutoff = cutoff.narrowed(
            find_cutoff(hash_counts.filter(cutoff.tied), col("_row"), cutoff.tied_taken)
        )
    return cutoff.reached


def sampled_mean_tokens(
    df: DataFrame,
    by: str,
    text_column: str,
    rows_per_draw: int = 10,
    seed: int = DEFAULT_SEED,
    vocabulary: Vocabulary = LED,
) -> DataFrame:
    """Return the row count, sample size and sample mean token count for each group."""
    sample = sample_rows(df, by, rows_per_draw, seed)
    token_count = col(count_column_name(vocabulary))
    return (
        with_token_counts(sample, {"text": text_column}, [vocabulary])
        .groupBy(by, "row_count")
        .agg(
            F.sum("drawn").alias("sample_rows"),
            (F.sum(token_count * col("drawn")) / F.sum("drawn")).alias(
                "mean_tokens_estimate"
            ),
        )
    )
