"""Exact corpus-wide word counts, kept in Spark and looked up per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    inline,
    length,
    row_number,
    shiftright,
    when,
)

from articlemill.llm.arrays import lengths_to_offsets, find_runs
from articlemill.llm.frames import Corpus, Workspace, store
from articlemill.llm.parcels import PARCEL_SCHEMA, Exchange, group_round_robin, unpack
from articlemill.llm.texts import (
    CHUNK_BYTES,
    Texts,
    Words,
    iter_chunks,
    make_list_array,
)

#: A word shape has three flags: starts with a capital, ends in punctuation, and is long.
_SHAPE_BITS = 3
SHAPES = 1 << _SHAPE_BITS
_HASH_BITS = 64 - _SHAPE_BITS
_IS_UPPERCASE = np.array([bytes([byte]).isupper() for byte in range(256)], np.uint8)
_IS_ASCII_NON_ALNUM = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class WordCounts:
    """A vocabulary ``table`` of ``word`` (key), ``bucket``, ``count`` and ``number`` (word ID).

    The most common words each get their own class. The remaining ``frequent`` words, and then all
    others, are binned by the bit length of their counts. IDs are ordered by class, from frequent to
    rare, then by key. ``class_sizes`` and ``class_counts`` hold word and token totals per class.
    """

    table: DataFrame
    exchange: Exchange
    frequent: int
    class_sizes: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(
        cls, corpus: Corpus, n_frequent_words: int, n_singleton_classes: int
    ) -> "WordCounts":
        """Count words, pre-aggregating so that a frequent word emits only one record per chunk."""
        exchange = corpus.exchange(4 * CHUNK_BYTES)

        def count_chunk_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                words, counts = _count_word_frequencies(chunk["text"])
                yield exchange.pack(exchange.bucket_of(words), words, counts)

        partial_counts = exchange.deliver(
            corpus.ordered_texts().mapInArrow(count_chunk_words, PARCEL_SCHEMA)
        )
        schema = "bucket int, words array<long>, counts array<long>"
        with Workspace(corpus.docs.sparkSession) as workspace:
            buckets = workspace.store(
                partial_counts.applyInArrow(_sum_word_counts, schema)
            )
            frequent_keys = _most_frequent(buckets, n_frequent_words)
            words = _assign_word_classes(buckets, frequent_keys, n_singleton_classes)
            table, sizes, counts = _assign_word_ids(words, exchange.buckets, workspace)
        return cls(table, exchange, len(frequent_keys), sizes, counts)

    def for_shards(self, shards: GroupedData, shard_exchange: Exchange) -> GroupedData:
        """Return each shard's packed word-to-ID mappings, to be read with ``lookup_word_ids``."""
        exchange = self.exchange

        def build_requests(shard: pa.Table) -> pa.Table:
            words, _ = _count_word_frequencies(shard["text"])
            shard_ids = np.broadcast_to(shard["shard"][0].as_py(), len(words))
            return pa.table(exchange.pack(exchange.bucket_of(words), words, shard_ids))

        def resolve_requests(requests: pa.Table, bucket: pa.Table) -> pa.Table:
            words, shard_ids = unpack(requests, 2)
            indices = lookup_word_indices(words, bucket["word"].to_numpy())
            is_known = indices >= 0
            word_ids = bucket["number"].to_numpy()
            return pa.table(
                shard_exchange.pack(
                    shard_ids[is_known], words[is_known], word_ids[indices[is_known]]
                )
            )

        requests = exchange.deliver(shards.applyInArrow(build_requests, PARCEL_SCHEMA))
        buckets = group_round_robin(self.table.drop("count"), "bucket")
        return shard_exchange.deliver(
            requests.cogroup(buckets).applyInArrow(resolve_requests, PARCEL_SCHEMA)
        )


def word_keys(words: Words) -> np.ndarray:
    """Return word hashes with the shape in the high bits, so that same-shape words sort together."""
    data = words.texts.data
    shapes = 4 * _IS_UPPERCASE.take(data.take(words.starts)) + (
        words.ends - words.starts > 6
    )
    shapes += 2 * _IS_ASCII_NON_ALNUM.take(data.take(words.ends - 1))
    hashes = words.hashes().view(np.int64) & (2**_HASH_BITS - 1)
    return shapes.astype(np.int64) << _HASH_BITS | hashes


def word_shapes(keys: np.ndarray) -> np.ndarray:
    """Extract the shape from each word key as an integer below ``SHAPES``."""
    return keys >> _HASH_BITS & (SHAPES - 1)


def lookup_word_ids(responses: pa.Table, words: np.ndarray) -> np.ndarray:
    """Return the ID of each word in a shard, or -1 for out-of-vocabulary words."""
    known_words, word_ids = unpack(responses, 2)
    return np.append(word_ids, -1)[lookup_word_indices(words, known_words)]


def lookup_word_indices(words: np.ndarray, known_words: np.ndarray) -> np.ndarray:
    """Return the index of each word in ``known_words``, or -1 if it is missing."""
    return (
        pc.index_in(words, pa.array(known_words, pa.int64())).fill_null(-1).to_numpy()
    )


def _count_word_frequencies(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(word_keys(Words.of(Texts.of(column))))
    run_starts, counts = find_runs(keys)
    return keys[run_starts], counts


def _sum_word_counts(bucket: pa.Table) -> pa.Table:
    words, counts = unpack(bucket, 2)
    order = np.argsort(words)
    run_starts, _ = find_runs(words[order])
    words = words[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    order = np.argsort(-counts, kind="stable")
    lengths = [len(words)]
    columns = [
        bucket["bucket"][:1],
        make_list_array(words[order], lengths),
        make_list_array(counts[order], lengths),
    ]
    return pa.table(columns, ["bucket", "words", "counts"])


def _most_frequent(buckets: DataFrame, limit: int) -> np.ndarray:
    """Return the top ``limit`` word keys by descending count, breaking ties by key."""
    top_per_bucket = (
        F.slice(name, 1, limit).alias(name) for name in ("words", "counts")
    )
    words = buckets.select(inline(arrays_zip(*top_per_bucket)))
    return (
        words.orderBy(desc("counts"), "words")
        .limit(limit)
        .toArrow()["words"]
        .to_numpy()
    )


def _assign_word_classes(
    buckets: DataFrame, frequent_keys: np.ndarray, n_singleton_classes: int
) -> DataFrame:
    """Return one row per word with a non-contiguous ``class`` ID, ordered from frequent to rare."""
    entries = inline(arrays_zip("words", "counts"))
    words = buckets.select("bucket", entries).toDF("bucket", "word", "count")
    ranks = pa.table({"word": frequent_keys, "rank": np.arange(len(frequent_keys))})
    ranks = broadcast(buckets.sparkSession.createDataFrame(ranks))
    rank = col("rank")
    frequency_bin = when(rank.isNull(), 128).otherwise(64) - length(F.bin("count"))
    class_id = when(rank < n_singleton_classes, rank).otherwise(
        n_singleton_classes + frequency_bin
    )
    return words.join(ranks, "word", "left").withColumn("class", class_id)


def _assign_word_ids(
    words: DataFrame, n_ranges: int, workspace: Workspace
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the stored words with IDs in ``number``, plus word and token totals per class.

    One class can hold most of the vocabulary, so each is partitioned by key range for sorting.
    """
    words = words.withColumn(
        "range", shiftright("word", _HASH_BITS - n_ranges.bit_length())
    )
    totals = count("*").alias("size"), F.sum("count").alias("tokens")
    ranges = workspace.store(words.groupBy("class", "range").agg(*totals))
    class_totals = sorted(ranges.groupBy("class").sum("size", "tokens").collect())
    classes, sizes, counts = np.array(class_totals, np.int64).reshape(-1, 3).T.copy()
    class_offsets = pa.table(
        {"class": classes, "first": lengths_to_offsets(sizes)[:-1]}
    )
    ranges = ranges.join(
        broadcast(words.sparkSession.createDataFrame(class_offsets)), "class"
    )
    range_offset = F.sum("size").over(
        Window.partitionBy("class").orderBy("range")
    ) - col("size")
    range_starts = ranges.select(
        "class", "range", (col("first") + range_offset).alias("start")
    )
    index_in_range = (
        row_number().over(Window.partitionBy("class", "range").orderBy("word")) - 1
    )
    indexed_df = words.withColumn("place", index_in_range).join(
        range_starts.hint("merge"), ["class", "range"]
    )
    word_id = (col("start") + col("place")).alias("number")
    return store(indexed_df.select("bucket", "word", "count", word_id)), sizes, counts
