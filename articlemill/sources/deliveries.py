"""Track processed deliveries of raw lines for incremental ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import LongType, TimestampType

from articlemill.operators.joins import broadcast_if_small
from articlemill.runtime.scratch import checkpoint
from articlemill.schemas import build_schema
from articlemill.sources.versioned import VersionedTable

_COMMIT_RECORD_SCHEMA = build_schema(
    delivered_at=TimestampType(), line_count=LongType(), checksum=LongType()
)


class DeliveryLog:
    """Commit log that stores the line count and line ID checksum of each processed delivery.

    A delivery is pending until a commit record matches it. This detects late-arriving deliveries
    and files added to existing ones, regardless of timestamp or the source table's layout.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._receipts = VersionedTable(spark, path, _COMMIT_RECORD_SCHEMA)

    def pending(
        self, lines: DataFrame, max_batches: int = 1
    ) -> list[tuple[DataFrame, DataFrame]]:
        """Return pending (lines, commit records) for up to ``max_batches`` equal time windows."""
        commit_records = lines.groupBy("delivered_at").agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("line_id")).alias("checksum"),
        )
        pending_df = checkpoint(
            commit_records.join(
                self._receipts.read(), _COMMIT_RECORD_SCHEMA.names, "left_anti"
            )
        )
        delivered_micros = unix_micros("delivered_at")
        min_ts, max_ts = pending_df.agg(
            F.min(delivered_micros), F.max(delivered_micros)
        ).first()
        if min_ts is None:
            return []
        window_ends = sorted(
            {
                min_ts + (max_ts - min_ts) * i // max_batches
                for i in range(1, max_batches + 1)
            }
        )
        pending_timestamps = broadcast_if_small(pending_df.select("delivered_at"))
        lines = lines.join(pending_timestamps, "delivered_at", "left_semi")
        batches = []
        for previous_end, window_end in zip([min_ts - 1, *window_ends], window_ends):
            bounds = (
                timestamp_micros(lit(bound)) for bound in (previous_end + 1, window_end)
            )
            in_window = col("delivered_at").between(*bounds)
            batches.append((lines.filter(in_window), pending_df.filter(in_window)))
        return batches

    def record(self, commit_records: DataFrame) -> None:
        """Mark deliveries as processed. They are reprocessed if the job stops before the commit."""
        log = self._receipts
        log.replace(
            log.next_version(), log.read().unionByName(commit_records).hint("rebalance")
        )
