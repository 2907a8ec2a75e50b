"""Compute the selection as of each delivery, for all deliveries at once.

Only ids and counts are read. Deliveries are numbered from 0, and a line is an id's current version
from delivery ``since`` (inclusive) to delivery ``until`` (exclusive).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from articlemill.functions.text import CLEAN_HEADING_TOKENIZER
from articlemill.operators.joins import broadcast_if_small
from articlemill.operators.keywords import Keywords
from articlemill.operators.selection import fits_budget, length_order
from articlemill.runtime.scratch import checkpoint
from articlemill.runtime.session import settings
from articlemill.schemas import BODY_COUNTS

_LENGTH_COLUMN = BODY_COUNTS.names[0]


class SelectionHistory:
    """Per-delivery selection snapshots, built from lines with ids, timestamps and token counts."""

    def __init__(
        self, counts_df: DataFrame, keywords: Keywords, budget: int, limit: int
    ):
        delivery_index = row_number().over(Window.orderBy("delivered_at")) - 1
        timestamps = counts_df.select("delivered_at").distinct()
        self._deliveries = broadcast_if_small(
            checkpoint(timestamps.withColumn("delivery", delivery_index))
        )
        self._count = self._deliveries.count()
        matched = keywords.with_match(counts_df, CLEAN_HEADING_TOKENIZER, "eligible")
        flagged_lines = matched.withColumn(
            "eligible", col("eligible") & fits_budget(budget)
        )
        self._selected = self._select(
            checkpoint(self._eligible_spans(flagged_lines)), limit
        )

    def latest_lines(self) -> DataFrame:
        """Return the ``line_id``s selected as of the latest delivery."""
        return self._selected.filter(col("delivery") == self._count - 1).select(
            "line_id"
        )

    def changes(self) -> DataFrame:
        """Return the ids that were ``added``, ``replaced`` or ``removed`` in each delivery."""
        delivery = col("delivery")
        line_id = col("line_id")
        window = Window.partitionBy("article_id").orderBy(delivery)
        in_previous = lag(delivery).over(window).eqNullSafe(delivery - 1)
        in_next = lead(delivery, 1, self._count).over(window) == delivery + 1
        entry_kind = when(~in_previous, "added").when(
            lag(line_id).over(window) != line_id, "replaced"
        )
        transitions = self._selected.withColumns(
            {"entry": entry_kind, "exit": when(~in_next, "removed")}
        )
        events = stack(
            lit(2), delivery, "entry", line_id, delivery + 1, "exit", lit(None)
        )
        changes = transitions.select(
            "article_id", events.alias("delivery", "change_kind", "line_id")
        )
        timestamped = changes.filter(col("change_kind").isNotNull()).join(
            self._deliveries, "delivery"
        )
        return timestamped.select(
            "delivered_at", "article_id", "change_kind", "line_id"
        )

    def _eligible_spans(self, flagged_lines: DataFrame) -> DataFrame:
        """Return the validity intervals of eligible lines that were ever the current version.

        Each id has at most one row per delivery.
        """
        version = struct("exported_at", "line_id", "eligible", *BODY_COUNTS.names)
        grouped = flagged_lines.join(self._deliveries, "delivered_at").groupBy(
            "article_id", "delivery"
        )
        window = Window.partitionBy("article_id").orderBy("delivery")
        return (
            grouped.agg(F.max(version).alias("version"))
            .withColumn("is_newest", col("version") == F.max("version").over(window))
            .filter("is_newest")
            .withColumn("until", lead("delivery", 1, self._count).over(window))
            .filter("version.eligible")
            .select("article_id", "version.*", col("delivery").alias("since"), "until")
        )

    def _select(self, spans: DataFrame, limit: int) -> DataFrame:
        """Return ``delivery``, ``article_id`` and ``line_id`` for every delivery's selection.

        A line is ranked only in deliveries where it meets the minimum selected length.
        """
        min_lengths = lit(self._floors(spans, limit)).cast("array<int>")
        active_deliveries = sequence("since", col("until") - 1)
        candidate_deliveries = F.filter(
            active_deliveries,
            lambda delivery: col(_LENGTH_COLUMN) >= min_lengths[delivery],
        )
        rank_window = Window.partitionBy("delivery").orderBy(
            *(k.order() for k in length_order())
        )
        ranked = spans.withColumn("delivery", explode(candidate_deliveries))
        ranked = ranked.withColumn("rank", row_number().over(rank_window))
        # Push down the limit so each task emits at most ``limit`` lines per delivery, even with ties.
        group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(limit)}
        with settings(spans.sparkSession, group_limit_conf):
            selected = ranked.filter(col("rank") <= limit)
            return checkpoint(selected.select("delivery", "article_id", "line_id"))

    def _floors(self, spans: DataFrame, limit: int) -> list[int]:
        """Compute the length of each delivery's ``limit``-th longest article from a histogram.

        Deliveries with fewer than ``limit`` eligible articles get 0.
        """
        deltas = stack(lit(2), "since", lit(1), "until", lit(-1)).alias("since", "step")
        length_window = Window.partitionBy(_LENGTH_COLUMN).orderBy("since")
        until = lead("since", 1, self._count).over(length_window)
        delivery_window = Window.partitionBy("delivery").orderBy(desc(_LENGTH_COLUMN))
        min_lengths = (
            spans.select(_LENGTH_COLUMN, deltas)
            .filter(col("since") < self._count)
            .groupBy(_LENGTH_COLUMN, "since")
            .agg(F.sum("step").alias("step"))
            .withColumns({"lines": F.sum("step").over(length_window), "until": until})
            .withColumn("delivery", explode(sequence("since", col("until") - 1)))
            .withColumn("reached", F.sum("lines").over(delivery_window))
            .filter(col("reached") >= limit)
            .groupBy("delivery")
            .agg(F.max(_LENGTH_COLUMN))
        )
        min_length_by_delivery = dict(min_lengths.collect())
        return [
            min_length_by_delivery.get(delivery, 0) for delivery in range(self._count)
        ]
