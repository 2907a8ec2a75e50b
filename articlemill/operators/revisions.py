"""Select the incoming article versions that supersede the stored ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct


def _version_key() -> Column:
    """Return the version sort key: export time, then line id. A null export time sorts oldest."""
    return struct("exported_at", "line_id")


def get_newer_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest ``incoming`` row per id, unless ``stored`` has the same or a newer version.

    Each task keeps only its latest row per id before the shuffle, so ids with many versions do
    not cause skew. Rows with a null id are dropped.
    """
    recency_rank = row_number().over(
        Window.partitionBy("article_id").orderBy(_version_key().desc())
    )
    latest = (
        incoming.filter(col("article_id").isNotNull())
        .withColumn("_recency", recency_rank)
        .filter(col("_recency") == 1)
    )
    stored_versions = stored.select("article_id", _version_key().alias("_stored"))
    return (
        latest.join(stored_versions, "article_id", "left")
        .filter(col("_stored").isNull() | (_version_key() > col("_stored")))
        .select(incoming.columns)
    )
