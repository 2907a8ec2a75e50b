"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data root. Every stage except
``pack`` preserves its input columns, regardless of their names, and updates ``n_chars`` when the
text changes. Null and duplicate ids pass through, and empty input produces empty output.
"""

import hashlib
import json
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from articlemill.llm.credentials import redact_secrets
from articlemill.llm.frames import Workspace, store
from articlemill.llm.jaccard_join import drop_near_duplicates
from articlemill.llm.jobs import train_quality_model, with_checksums
from articlemill.llm.packing import pack_documents
from articlemill.llm.quality import evaluate_quality
from articlemill.llm.suffix_dedup import remove_repeated_strings
from articlemill.runtime.storage import Storage, join
from articlemill.sources.tables import (
    VARIED_TEXT_TASK_BYTES,
    read_table_as_stored,
    repartition_if_needed,
    table_path,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageOutput(NamedTuple):
    """The name, Parquet output folder and row count of a completed stage."""

    name: str
    folder: str
    rows: int


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_root: str
) -> DataFrame:
    """Drop documents that fail the quality filter, including those with null or empty text.

    The model is trained on the labelled documents under ``data_root``.
    """
    scored = evaluate_quality(
        _alias_passthrough_columns(docs), train_quality_model(spark, data_root)
    )
    return _restore_columns(scored.filter("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Identical
    rows are also deduplicated. Texts with no words, including nulls, are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_root: str
) -> DataFrame:
    """Remove all occurrences of duplicate 200-byte substrings, aligned to character boundaries.

    Documents reduced to only whitespace are dropped. Null and empty texts pass through unchanged.
    """
    result = remove_repeated_strings(
        _alias_passthrough_columns(docs), whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept_bytes").cast("string")
    return _restore_columns(
        result.filter(~is_modified | remaining_text.rlike(r"\S")),
        docs,
        when(is_modified, remaining_text),
    )


def blank_secrets(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Redact secrets and their linked parts with a placeholder. No rows are dropped."""
    redacted_text = when(size("secrets") > 0, col("redacted_text"))
    return _restore_columns(
        redact_secrets(_alias_passthrough_columns(docs)), docs, redacted_text
    )


def pack(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Pack all rows into sequences of 1024 tokens. Null text contributes only a separator."""
    return with_checksums(pack_documents(docs))


def run_stages(
    spark: SparkSession, data_root: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on ``documents``, writing intermediate Parquet to the shared folder."""
    docs = _read_raw_documents(spark, data_root)
    intermediates = []
    with Workspace(spark) as workspace:
        for _, stage in stages[:-1]:
            docs = workspace.store(stage(spark, docs, data_root))
            workspace.drop(*intermediates)
            intermediates = [docs]
        return store(stages[-1][1](spark, docs, data_root))


def resume_stages(
    spark: SparkSession,
    data_root: str,
    stages: Sequence[tuple[str, Stage]],
    output_root: str,
) -> list[StageOutput]:
    """Like ``run_stages``, but checkpoint every stage's output and skip completed stages.

    Each attempt writes a new folder under ``output_root``, then a manifest under ``receipts``.
    Manifests are keyed by stage name and input fingerprint, which covers either the current
    ``documents`` and ``labels`` files or the previous stage's exact output folder. Nothing is ever
    overwritten or deleted, so rename a stage when its logic changes.
    """
    storage = Storage(spark)
    table_paths = (table_path(data_root, name) for name in ("documents", "labels"))
    input_id = " ".join(map(storage.fingerprint, filter(storage.exists, table_paths)))
    docs = _read_raw_documents(spark, data_root)
    outputs = []
    for name, stage in stages:
        input_hash = hashlib.sha256(input_id.encode()).hexdigest()[:16]
        manifest_path = join(output_root, "receipts", f"{name}-{input_hash}.json")
        if not storage.exists(manifest_path):
            folder = storage.new_folder(output_root, name)
            n_rows = store(stage(spark, docs, data_root), folder).count()
            manifest = {"folder": posixpath.basename(folder), "rows": n_rows}
            storage.write(manifest_path, json.dumps(manifest), replace=False)
        manifest = json.loads(storage.read_text(manifest_path))
        input_id = manifest["folder"]
        outputs.append(StageOutput(name, join(output_root, input_id), manifest["rows"]))
        docs = spark.read.parquet(outputs[-1].folder)
    return outputs


def _read_raw_documents(spark: SparkSession, data_root: str) -> DataFrame:
    raw_docs = read_table_as_stored(spark, data_root, "documents")
    return repartition_if_needed(raw_docs, task_bytes=VARIED_TEXT_TASK_BYTES)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except id and text by position, so operators cannot overwrite them."""
    required_columns = "doc_id", "text"
    return docs.toDF(
        *(
            name if name in required_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(
    result: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the original columns of ``docs``, applying ``new_text`` where it is not null."""
    updates = (
        {} if new_text is None else {"text": new_text, "n_chars": length(new_text)}
    )
    columns = (
        coalesce(updates[name], alias) if name in updates else col(alias)
        for name, alias in zip(docs.columns, _alias_passthrough_columns(docs).columns)
    )
    return result.select(*columns).toDF(*docs.columns)
