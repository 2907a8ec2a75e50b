"""Tests for preserving all raw record fields through counting, selection and splitting."""

import json

from articlemill.plans.records import carry_fields_job
from articlemill.schemas import ARTICLE
from tests.helpers import read_records


def drop_null_fields(record: dict) -> dict:
    return {name: value for name, value in record.items() if value is not None}


def get_extra_fields(row: dict) -> dict:
    record = drop_null_fields(json.loads(row["line"]))
    return {name: value for name, value in record.items() if name not in ARTICLE.names}


def as_record(row: dict) -> dict:
    return drop_null_fields(
        {name: row[name] for name in ARTICLE.names}
    ) | get_extra_fields(row)


def test_preserves_extra_json_values_verbatim(spark, tmp_path):
    extra_fields = (
        '"big":1e400,"exact":0.10000000000000000000001,"labels":[3, "3", {"k": null}]'
    )
    line = (
        f'{{"article_id":"a",{extra_fields},"section_names":["results"],"gone":null}}'
    )
    (tmp_path / "orig_train.txt").write_text(f"{line}\nno record\n")
    (row,) = carry_fields_job(spark, tmp_path, tmp_path).collect()
    assert (row.extra_names, row.extra_json) == (
        ["big", "exact", "labels"],
        f"{{{extra_fields}}}",
    )
    assert extra_fields in (tmp_path / "train.txt").read_text()
    quarantine_df = spark.read.parquet(
        str(tmp_path / "records" / "counted" / "output=quarantine")
    )
    assert quarantine_df.select("status", "line").collect() == [
        ("malformed", "no record")
    ]


def test_recomputed_token_count_overrides_stale_input_field(spark, tmp_path):
    (tmp_path / "orig_train.txt").write_text('{"LEDtextT": 99}\n')
    carry_fields_job(spark, tmp_path, tmp_path)
    assert read_records(tmp_path / "countedTokens.txt") == [
        {"LEDtextT": 2, "PXtextT": 1}
    ]
