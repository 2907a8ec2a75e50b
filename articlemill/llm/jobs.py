"""Jobs that apply each operator to a full table under a data root.

Large outputs such as texts and token ids are returned as digests, so that two runs can be compared
row by row cheaply. Call the operators directly for the full results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from articlemill.llm import bpe
from articlemill.llm.boosting import BoostedTrees
from articlemill.llm.credentials import STANDALONE_KINDS, scan_secrets
from articlemill.llm.jaccard_join import cluster_near_duplicates
from articlemill.llm.nn_descent import find_near_duplicate_vectors
from articlemill.llm.packing import pack_documents
from articlemill.llm.pseudo_likelihood import fit_masked_model, score_documents
from articlemill.llm.quality import fit_quality_model, evaluate_quality
from articlemill.llm.suffix_dedup import remove_repeated_strings
from articlemill.llm.token_ids import DEFAULT_TOKENIZER
from articlemill.llm.window_dedup import remove_repeated_windows
from articlemill.sources.tables import (
    VARIED_TEXT_TASK_BYTES,
    read_table_as_stored,
    repartition_if_needed,
)


def read_documents(
    spark: SparkSession, data_root: str, *extra_columns: str
) -> DataFrame:
    """Read ids and texts from ``documents``, repartitioning if needed to use all cores."""
    docs = read_table_as_stored(spark, data_root, "documents")
    return repartition_if_needed(
        docs.select("doc_id", "text", *extra_columns), task_bytes=VARIED_TEXT_TASK_BYTES
    )


def train_quality_model(spark: SparkSession, data_root: str) -> BoostedTrees:
    """Train the quality model using the ``labels`` table."""
    labels = read_table_as_stored(spark, data_root, "labels")
    return fit_quality_model(read_documents(spark, data_root), labels)


def secret_scan(spark: SparkSession, data_root: str) -> DataFrame:
    """List each document's secrets and related credential parts as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_root)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STANDALONE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STANDALONE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(array_distinct("secrets.credential")).cast("long").alias("n_credentials"),
    )


def embedding_near_dedup(
    spark: SparkSession, data_root: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity and keep the first of each cluster."""
    vectors = read_table_as_stored(spark, data_root, "embeddings").select(
        "vec_id", "embedding"
    )
    result, recall = find_near_duplicate_vectors(vectors, threshold)
    return result.drop("embedding").withColumn(
        "audited_recall", lit(recall).cast("double")
    )


def substring_dedup(spark: SparkSession, data_root: str, window: int = 13) -> DataFrame:
    """Remove word windows that already appear in an earlier document."""
    result = remove_repeated_windows(read_documents(spark, data_root), window)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return result.select("doc_id", "n_words", "n_removed", digest)


def suffix_array_dedup(
    spark: SparkSession, data_root: str, length: int = 200
) -> DataFrame:
    """Remove every long byte string that occurs more than once in the corpus."""
    result = remove_repeated_strings(read_documents(spark, data_root), length)
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return result.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def bpe_round_trip(
    spark: SparkSession, data_root: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode every document to token ids and decode them back to text."""
    return bpe.encode(read_documents(spark, data_root), tokenizer, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    docs = read_documents(spark, data_root)
    return score_documents(docs, fit_masked_model(docs)).drop("text")


def quality_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the rule and model filters."""
    docs = read_documents(spark, data_root)
    return evaluate_quality(docs, train_quality_model(spark, data_root)).drop("text")


def jaccard_classes(
    spark: SparkSession, data_root: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_root), width, threshold
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_pieces(
    spark: SparkSession, data_root: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Pack all documents into 1024-token sequences, returning one row per document piece."""
    pieces = pack_documents(read_documents(spark, data_root), tokenizer)
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of ``token_ids``, to the packed pieces."""
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_columns = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_columns, "token_ids"
    )
