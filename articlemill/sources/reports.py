"""Write text reports from small, precomputed aggregates."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from articlemill.operators.profiling import ENTRY_LABELS, ReportLine
from articlemill.runtime.storage import Storage, join
from articlemill.schemas import RELEASED_SPLITS
from articlemill.sources.layout import FUNNEL_LOG

#: Funnel log labels, keyed by stage.
FUNNEL_LABELS = {
    "total": "Total number of articles",
    "within_budget": "Number of articles <= {budget} tokens",
    "section_match": "Number of articles with a section match",
}


def write_funnel_log(
    spark: SparkSession, stage_counts: Mapping[str, int], budget: int, folder: str
) -> None:
    """Write one ``label: count`` line for each stage of the funnel, in stage order."""
    log = "".join(
        f"{label}: {stage_counts[stage]}\n" for stage, label in FUNNEL_LABELS.items()
    )
    Storage(spark).write(join(folder, FUNNEL_LOG), log.format(budget=budget))


def write_profile_reports(
    profile_df: DataFrame, lines: Sequence[ReportLine], folder: str, pattern: str
) -> None:
    """Write one report of ``label:value`` lines per split; undefined values print as ``nan``.

    If a split has become empty, its stale report is overwritten with one showing zero entries.
    """
    storage = Storage(profile_df.sparkSession)
    rows_by_key = {
        (row["split"], row.tokenizer, row.text_kind): row
        for row in profile_df.collect()
    }

    def get_report_path(split: str) -> str:
        return join(folder, pattern.format(split=quote(split, safe="")))

    def get_metric(split: str, line: ReportLine) -> object:
        row = rows_by_key.get((split, line.tokenizer, line.text_kind))
        if row is None or row[line.column] is None:
            return 0 if line.column in ENTRY_LABELS else "nan"
        return row[line.column]

    reported_splits = {
        split for split in RELEASED_SPLITS if storage.exists(get_report_path(split))
    }
    for split in reported_splits | {split for split, _, _ in rows_by_key}:
        report = "".join(f"{line.label}:{get_metric(split, line)}\n" for line in lines)
        storage.write(get_report_path(split), report)
