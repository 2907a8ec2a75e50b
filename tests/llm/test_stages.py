"""Tests for the stages from raw documents to token sequences. The password in this file is fake."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from articlemill.llm import stages
from tests.helpers import collect_rows
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

FILTERS = [
    stages.keep_good_documents,
    stages.keep_one_of_each,
    stages.cut_repeated_passages,
    stages.blank_secrets,
]


def write_root(spark, directory, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(0)
    clean = [corpora.random_prose(rng, 120) for _ in range(45)]
    low_quality = [
        corpora.random_prose(rng, 120).replace(" ", "### ") for _ in range(21)
    ]
    a, b, c, passage = (corpora.random_prose(rng, 80) for _ in range(4))
    injected_docs = {
        100: clean[0],
        101: corpora.apply_random_edits(rng, clean[1], 1),
        102: f"{a}1{passage}",
        103: f"{passage}2{b}",
        104: f"{c} password=madeupword",
        105: None,
    }
    rows = [*enumerate(clean + low_quality), *injected_docs.items()]
    labels = [(n, int(n < 45)) for n in range(5, 65)]
    root = write_root(spark, tmp_path, rows, labels)
    pieces = collect_rows(corpus_pipeline.run(spark, root))
    texts = {
        doc_id: library_tokenizer.decode(np.frombuffer(token_ids, "<u4")[:-1].tolist())
        for doc_id, token_ids in brute.concatenate_pieces(
            pieces, "doc_id", "start"
        ).items()
    }
    assert texts == {
        **dict(enumerate(clean)),
        102: f"{a}1",
        103: f"2{b}",
        104: f"{c} [REDACTED]",
    }


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_root(spark, tmp_path, [], [])).collect() == []
    )


@pytest.mark.parametrize("stage", FILTERS)
def test_edge_case_rows_and_column_name_collisions(spark, tmp_path, stage):
    rng = random.Random(1)
    duplicate_text = corpora.random_prose(rng, 70)
    long_text = corpora.random_prose(rng, 300_000)
    blank_rows = [(None, None), (1, "")]
    secret_row = (3, "token=madeupword!")
    rows = [
        *blank_rows,
        (2, duplicate_text),
        (2, duplicate_text),
        secret_row,
        (None, long_text),
    ]
    expected = {
        stages.keep_good_documents: [(2, duplicate_text), (2, duplicate_text)],
        stages.keep_one_of_each: [*blank_rows, (2, duplicate_text), secret_row],
        stages.cut_repeated_passages: [*blank_rows, secret_row],
        stages.blank_secrets: [
            *blank_rows,
            (2, duplicate_text),
            (2, duplicate_text),
            (3, "[REDACTED]!"),
        ],
    }[stage] + [(None, long_text)]
    extra_columns = ["kept", "n_removed", "secrets", "n_shingles", "_3", "row"]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), **{n: lit(n) for n in extra_columns}}
    )
    result = stage(spark, docs, write_root(spark, tmp_path, [], []))
    assert result.dtypes == docs.dtypes
    assert collect_sorted_tuples(result, *docs.columns) == sort_rows(
        (doc_id, text, None if text is None else len(text), None, *extra_columns)
        for doc_id, text in expected
    )
