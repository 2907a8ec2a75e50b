"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from articlemill.catalog import JOBS
from articlemill.operators.funnel import select_articles
from articlemill.operators.parsing import is_valid_line, parse_lines
from articlemill.operators.revisions import get_newer_records
from articlemill.operators.splitting import SplitRatios, split_articles
from articlemill.runtime.session import settings
from articlemill.sources.tables import read_table
from tests.helpers import get_physical_plan, write_tables

TEXT_COLUMNS = {
    "article_text",
    "abstract_text",
    "sections",
    "section_text",
    "section_summary",
}


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def columns_read(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


@pytest.mark.parametrize(
    "name",
    [
        "approx_split",
        "clean_abstract_markup",
        "clean_markup_until_stable",
        "clean_section_names",
        "exclude_train_ids",
        "fraction_take",
        "keyword_section_filter",
        "normalise_section_text",
        "section_id_filter",
        "split_articles_job",
        "union_article_sources",
    ],
)
def test_text_jobs_have_no_shuffles_or_python_udfs(spark, sample_root, name):
    plan = get_physical_plan(JOBS[name](spark, sample_root))
    assert count_shuffles(plan) == 0 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "markup_token_savings",
        "pattern_token_counts",
        "section_token_counts",
        "token_budget_filter",
    ],
)
def test_token_counting_uses_single_arrow_eval_without_shuffle(
    spark, awkward_root, name
):
    plan = get_physical_plan(JOBS[name](spark, awkward_root))
    assert (count_shuffles(plan), re.findall(r"\w+EvalPython", plan)) == (
        0,
        ["ArrowEvalPython"],
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_entry_counts",
        "articles_without_sections",
        "budget_sweep",
        "filter_verdicts",
        "funnel_stage_profile",
        "keyword_hit_counts",
        "sections_per_article",
        "split_counts",
        "split_overlap_audit",
        "topk_longest",
    ],
)
def test_report_jobs_prune_text_columns(spark, sample_root, name):
    scanned_columns = columns_read(get_physical_plan(JOBS[name](spark, sample_root)))
    assert scanned_columns and scanned_columns.isdisjoint(TEXT_COLUMNS)


def test_selection_pushes_down_cutoff_and_avoids_single_partition(spark, sample_root):
    counted_df = read_table(spark, sample_root, "counted_articles")
    plan = get_physical_plan(select_articles(counted_df, limit=20).articles)
    assert (
        not re.search("Sort|TakeOrdered|SinglePartition", plan)
        and count_shuffles(plan) == 1
    )
    assert "GreaterThan(led_text_tokens" in plan


def test_filter_on_parsed_lines_does_not_reparse_json(spark, awkward_root):
    parsed_df = parse_lines(read_table(spark, awkward_root, "article_lines"))
    filtered_df = parsed_df.filter(is_valid_line() & parsed_df.article_id.isNotNull())
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_delivered_at_filter_is_pushed_down_through_parser(spark, awkward_root):
    valid_df = parse_lines(read_table(spark, awkward_root, "article_lines")).filter(
        is_valid_line()
    )
    assert "GreaterThan(delivered_at" in get_physical_plan(
        valid_df.filter("delivered_at > '2024-03-03'")
    )


def test_older_record_versions_are_dropped_before_shuffle(spark, awkward_root):
    parsed_df = parse_lines(read_table(spark, awkward_root, "article_lines"))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(get_newer_records(parsed_df, parsed_df)),
    )


def test_sampling_filter_runs_before_tokenization(spark, sample_root):
    plan = get_physical_plan(JOBS["sampled_token_means"](spark, sample_root))
    assert "Window" not in plan and plan.count("FileScan") == 1
    assert re.search(r"ArrowEvalPython.*Filter [^\n]* div ", plan, re.DOTALL)


def test_each_line_is_parsed_once(spark, awkward_root):
    parsed_df = parse_lines(read_table(spark, awkward_root, "article_lines"))
    assert get_physical_plan(parsed_df).count("from_json") == 1


def test_two_split_boundaries_within_duplicates_add_only_one_scan(spark, tmp_path):
    duplicate_rows = [{"article_id": str(n % 23)} for n in range(23 * 7)]
    articles = read_table(
        spark, write_tables(tmp_path, {"articles": duplicate_rows}), "articles"
    )
    split_df = split_articles(articles, shares=SplitRatios(train=0.5))
    assert get_physical_plan(split_df).count("FileScan") == 2
    split_sizes = dict(split_df.groupBy("split").count().collect())
    assert split_sizes == {"train": 80, "val": 38, "test": 35, "dropped": 8}
