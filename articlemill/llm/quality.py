"""Score document quality with two heuristic rules and boosted trees over text statistics."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from articlemill.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from articlemill.llm.frames import add_columns, text_column
from articlemill.llm.text_statistics import (
    MONOTONE_CONSTRAINTS,
    TextCounts,
    extract_features,
)
from articlemill.llm.texts import Texts, flatten, make_list_array, make_struct_array

_QUALITY_SCHEMA = ", ".join(f"{name} long" for name in TextCounts._fields) + (
    ", base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    boosting_config: BoostingConfig = BoostingConfig(),
    seed: int = 42,
) -> BoostedTrees:
    """Fit boosted trees to a random sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Only the sampled labels are broadcast, and
    only their features are collected to the driver. Labels with a null in either column are
    ignored. For duplicate ids, the minimum label and feature vector are used. If there are no
    valid labels, the model accepts every document.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = sample.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = add_columns(
        labelled, lambda: _features, "features array<double>", text_column()
    )
    examples = featurized.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = flatten(examples["features"])[0].reshape(-1, len(MONOTONE_CONSTRAINTS))
    is_positive = examples["quality"].to_numpy() > 0
    return fit_boosted_trees(
        features, is_positive, list(MONOTONE_CONSTRAINTS.values()), boosting_config
    )


def evaluate_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_score: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Score each document and flag whether it passes the quality filter, without a shuffle.

    Adds these columns, replacing any with the same name; other columns pass through:

    * ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their code points
    * ``n_symbols``: the number of characters in ``#*$%&|<>``
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: the number of words covered by trigrams that repeat within the text
    * ``base_failed``: whether the text has too few words or too high a share of repeated words
    * ``quality_score``: the predicted probability that the document is high quality
    * ``kept``: whether the document passes both rules and scores at least ``min_score``

    Each row is evaluated on its text alone, regardless of its id or any duplicate rows. Null text
    is treated as empty and fails. Texts are never truncated. Empty input produces empty output.
    """

    def score_batch(column: pa.Array) -> pa.StructArray:
        counts, features = extract_features(Texts.of(column))
        scores = model.probabilities(features)
        failed_rules = counts.n_words < min_words
        failed_rules |= (
            100 * counts.n_repeat_words > max_repeated_percent * counts.n_words
        )
        passed = ~failed_rules & (scores >= min_score)
        return make_struct_array(
            **counts._asdict(),
            base_failed=failed_rules,
            kept=passed,
            quality_score=scores,
        )

    return add_columns(docs, lambda: score_batch, _QUALITY_SCHEMA, text_column())


def _features(column: pa.Array) -> pa.StructArray:
    _, features = extract_features(Texts.of(column))
    return make_struct_array(
        features=make_list_array(
            features.ravel(), [len(MONOTONE_CONSTRAINTS)] * len(features)
        )
    )
