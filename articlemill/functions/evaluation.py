"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for ``withColumn`` so it is evaluated once per row, however it is used later.

    Predicate pushdown inlines a projected expression into the filter, which would parse or
    tokenize the text a second time. Spark does not inline the output of a generator.
    """
    return explode_outer(array(expr))
