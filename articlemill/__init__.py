"""Prepare, split and profile long-document summarisation corpora with Spark.

Each package builds on those before it: ``runtime`` (session and storage), ``functions`` (column
expressions), ``operators`` (DataFrame transformations), ``sources`` (readers and writers),
``plans`` (batch jobs over a data root) and ``streaming`` (their incremental counterparts).
"""

__version__ = "0.1.0"
