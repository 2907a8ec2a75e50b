"""Joins and unions of whole corpora whose keys may be heavily skewed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, lit, octet_length

from articlemill.runtime.scratch import checkpoint

#: The maximum broadcast size and the per-row overhead of a broadcast table, in bytes.
BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD = 48

#: Keys with more rows than this are hot keys. The largest ``_MAX_HOT_KEYS`` of them bypass the
#: shuffle, so any hot key that is still shuffled has at most a ten-thousandth of all rows.
HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan ``df`` to check whether its estimated broadcast size is at most ``limit`` bytes."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return (
        df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD)).first()[0] or 0
    ) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``fits_broadcast``."""
    return broadcast(df) if fits_broadcast(df, limit) else df


def skew_aware_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with unique join keys, avoiding partition skew.

    A small table is broadcast. For a large one, only the hot-key entries are broadcast, so rows
    with a hot key (which may be null) are not shuffled. All other rows use a shuffle join.
    """
    if fits_broadcast(lookup_df, broadcast_bytes):
        return rows.join(broadcast(lookup_df), key, "left")
    hot_key_counts = rows.groupBy(key).count().filter(col("count") > hot_key_rows)
    hot_keys = checkpoint(
        hot_key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).select(key)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup_df, key, "left")
    broadcast_keys = broadcast(hot_keys.withColumnRenamed(key, "_hot"))
    is_hot = col(key).eqNullSafe(col("_hot"))
    hot_lookup = lookup_df.join(broadcast_keys, is_hot, "left_semi")
    hot_joined = rows.join(broadcast_keys, is_hot, "left_semi").join(
        broadcast(hot_lookup), key, "left"
    )
    return (
        rows.join(broadcast_keys, is_hot, "left_anti")
        .join(lookup_df, key, "left")
        .unionByName(hot_joined)
    )


def exclude_ids(
    rows: DataFrame,
    excluded: DataFrame,
    key: str = "article_id",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows whose id is non-null and does not occur in ``excluded``.

    Rows with a null id cannot be checked, so they are dropped. Nulls in ``excluded`` are ignored,
    unlike in SQL's ``NOT IN``, which would return no rows. Full rows are shuffled only if even
    the ids common to both sides are too large to broadcast.
    """
    rows_with_id = rows.filter(col(key).isNotNull())
    excluded_ids = excluded.select(key).filter(col(key).isNotNull())
    if fits_broadcast(excluded_ids, broadcast_bytes):
        return rows_with_id.join(broadcast(excluded_ids), key, "left_anti").select(
            rows.columns
        )
    shared_ids = checkpoint(
        excluded_ids.distinct().join(rows_with_id.select(key).distinct(), key)
    )
    flagged = skew_aware_left_join(
        rows_with_id, shared_ids.withColumn("_shared", lit(True)), key, broadcast_bytes
    )
    return flagged.filter(col("_shared").isNull()).select(rows.columns)


def union_sources(sources: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union all sources by column name, recording each row's source name in ``source_column``."""
    tagged_dfs = (
        df.select(lit(name).alias(source_column), "*") for name, df in sources.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
