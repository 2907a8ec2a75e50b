"""Estimate token counts from text features that do not require a vocabulary."""

import itertools
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from articlemill.functions.text import count_occurrences
from articlemill.functions.vocabulary import LED, Vocabulary
from articlemill.operators.counting import count_column_name, with_token_counts
from articlemill.runtime.storage import Storage

#: Ridge penalty that shrinks the weights towards a tokens-per-character baseline. Equivalent to a
#: few texts, it stabilises fits on very small samples and has negligible effect on a full corpus.
_PRIOR = 30.0


def text_features(text: Column | str) -> dict[str, Column]:
    """Count characters, extra bytes of multibyte characters, spaces and placeholder prefixes."""
    text = coalesce(text, lit(""))
    return {
        "characters": F.length(text),
        "extra_bytes": octet_length(text) - F.length(text),
        "spaces": count_occurrences(text, " "),
        "placeholders": count_occurrences(text, "@"),
    }


@dataclass(frozen=True)
class TokenEstimator:
    """A linear token count model: special tokens (``marks``) plus weighted ``text_features``."""

    marks: int
    weights: dict[str, float]

    def estimate(self, text: Column | str) -> Column:
        """Estimate the token count, with ``marks`` as the lower bound. Evaluated in the JVM."""
        terms = (
            feature * self.weights[name]
            for name, feature in text_features(text).items()
        )
        return greatest(sum(terms), lit(0.0)) + self.marks

    def save(self, spark: SparkSession, path: str) -> None:
        Storage(spark).write(path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenEstimator":
        return cls(**json.loads(Storage(spark).read_text(path)))


def fit_token_estimator(
    df: DataFrame, text_column: str, vocabulary: Vocabulary = LED
) -> TokenEstimator:
    """Fit by weighted least squares, aggregating the 4x4 normal equations in a single Spark scan.

    Token count variance grows with text length, so each text is weighted by its inverse length.
    """
    features = text_features(text_column)
    names = list(features)
    training_df = with_token_counts(df, {"text": text_column}, [vocabulary]).select(
        *(feature.cast("double").alias(name) for name, feature in features.items()),
        (col(count_column_name(vocabulary)) - vocabulary.marks).alias("tokens"),
    )
    length = greatest("characters", lit(1.0))
    pairs = itertools.product(names, [*names, "tokens"])
    sums = training_df.agg(*(F.sum(col(a) * col(b) / length) for a, b in pairs)).first()
    equations = np.array([value or 0.0 for value in sums]).reshape(len(names), -1)
    gram_matrix = equations[:, :-1]
    rhs = equations[:, -1]

    prior_weights = np.zeros(len(names))
    if gram_matrix[0, 0]:
        prior_weights[0] = rhs[0] / gram_matrix[0, 0]
    weights = np.linalg.solve(
        gram_matrix + _PRIOR * np.eye(len(names)), rhs + _PRIOR * prior_weights
    )
    return TokenEstimator(vocabulary.marks, dict(zip(names, weights.tolist())))
