"""Check the token counting step and its reports against actual tokenizer output."""

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from articlemill.operators.estimator import TokenEstimator, fit_token_estimator
from articlemill.plans import counting
from articlemill.schemas import COUNTED_ARTICLE

COUNTED_COLUMNS = ("line_id", *COUNTED_ARTICLE.names)


def test_saved_estimator_generalizes_to_another_corpus(
    spark, sample_root, large_root, tmp_path
):
    counting.learn_token_estimator(spark, sample_root, tmp_path)
    model = TokenEstimator.load(spark, str(tmp_path / "token_estimator.json"))
    eval_df = spark.read.parquet(f"{large_root}/article_sections.parquet")
    estimated_total = eval_df.agg(F.sum(model.estimate("section_text"))).first()[0]
    actual_total_df = counting.section_token_counts(spark, large_root).agg(
        F.sum("led_text_tokens")
    )
    assert estimated_total == pytest.approx(actual_total_df.first()[0], rel=0.02)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_estimator_without_training_text_counts_only_special_tokens(spark, texts):
    train_df = spark.createDataFrame([(text,) for text in texts], "text string")
    estimate = fit_token_estimator(train_df, "text").estimate(lit("any text , at all"))
    assert spark.range(1).select(estimate).first()[0] == 2
