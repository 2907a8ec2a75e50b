"""Score documents by their pseudo-log-likelihood under a masked language model.

Each word is masked in turn, and a network predicts its probability from the context on both sides.
The network uses a hierarchical softmax: it predicts a word class, then each branch on the path
through that class's tree. Every word in the corpus has its own leaf, so the vocabulary size is
unbounded and the word probabilities sum to one at every position.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, try_divide

from articlemill.llm.arrays import lengths_to_offsets, parent_indices
from articlemill.llm.frames import Corpus, compute_columns, shard_id, store
from articlemill.llm.parcels import group_round_robin
from articlemill.llm.texts import CHUNK_BYTES, Texts, Words, make_struct_array
from articlemill.llm.window_network import PADDING_ID, Sequences, WindowNetwork
from articlemill.llm.word_counts import (
    SHAPES,
    WordCounts,
    lookup_word_ids,
    word_shapes,
    word_keys,
)
from articlemill.llm.word_trees import WordTrees

#: Number of weight vectors summed per task in the tree aggregation.
_FAN_IN = 32

_OUTPUT_COLUMNS = ["n_tokens", "log_likelihood", "pseudo_perplexity"]


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. Only the network is sent to executors."""

    #: Number of context words on each side of the masked word.
    radius: int = 2
    #: Number of most frequent words with their own embedding; rarer words share one per word shape.
    embedded_words: int = 16_384
    #: Number of most frequent words that get their own class.
    class_words: int = 16
    dimensions: int = 8
    hidden_units: int = 24
    learning_rate: float = 0.5
    #: Number of training rounds, each on a disjoint part of the corpus and ending in weight averaging.
    parts: int = 4
    #: Bytes of text that each network replica trains on before the replicas are averaged.
    shard_bytes: int = 4 << 20
    seed: int = 42
    #: Number of top levels in each class's tree whose internal nodes do not share weights.
    tree_levels: int = 10


class Lexicon(NamedTuple):
    """The vocabulary's softmax ``trees``. The first ``embedded`` words have their own embeddings.

    The rarest class ends with one leaf per word shape for out-of-vocabulary words.
    """

    trees: WordTrees
    embedded: int

    @classmethod
    def of(cls, word_counts: WordCounts, levels: int) -> "Lexicon":
        """Build a lexicon from word counts."""
        sizes = word_counts.class_sizes
        sizes = np.append(sizes[:-1], sizes[-1:].sum() + SHAPES)
        return cls(WordTrees(sizes, levels), word_counts.frequent)

    def write(self, texts: pa.ChunkedArray, word_lookup: pa.Table) -> pa.Array:
        """Serialize each text's tokens to bytes. A token encodes a word id and a word shape."""
        words = Words.of(Texts.of(texts))
        keys = word_keys(words)
        word_ids = lookup_word_ids(word_lookup, keys)
        shapes = word_shapes(keys)
        word_ids = np.where(
            word_ids < 0, self.trees.n_words - SHAPES + shapes, word_ids
        )
        tokens = (word_ids * SHAPES + shapes).astype(self._token_type)
        return Texts(
            tokens.view(np.uint8), lengths_to_offsets(words.counts * tokens.itemsize)
        ).to_arrow()

    def read(self, column: pa.Array | pa.ChunkedArray) -> Sequences:
        """Deserialize tokens from ``write`` into input sequences for the network."""
        packed = Texts.of(column)
        tokens = packed.data.view(self._token_type)
        word_ids = (tokens // SHAPES).astype(np.int64)
        shapes = tokens.astype(np.uint8) % SHAPES
        inputs = (
            PADDING_ID
            + 1
            + np.where(word_ids < self.embedded, SHAPES + word_ids, shapes)
        )
        classes, leaves = self.trees.place(word_ids)
        return Sequences(
            inputs, classes, packed.lengths // tokens.itemsize, leaves, self.trees
        )

    @property
    def _token_type(self) -> np.dtype:
        return np.min_scalar_type(self.trees.n_words * SHAPES)


class Encoded(NamedTuple):
    """A tokenized ``corpus``, whose ``table`` holds the key and ``tokens`` of each distinct row."""

    corpus: Corpus
    table: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, lexicon: Lexicon, word_counts: WordCounts) -> "Encoded":
        """Encode every document by looking up its word ids."""

        def encode_shard(shard: pa.Table, word_lookup: pa.Table) -> pa.Table:
            tokens = lexicon.write(shard["text"], word_lookup)
            return shard.select(["id", "variant"]).append_column("tokens", tokens)

        exchange = corpus.exchange(2 * CHUNK_BYTES)
        shards = group_round_robin(corpus.shards(exchange.buckets), "shard")
        cogrouped = shards.cogroup(word_counts.for_shards(shards, exchange))
        schema = "id long, variant long, tokens binary"
        return cls(corpus, store(cogrouped.applyInArrow(encode_shard, schema)))


class MaskedModel(NamedTuple):
    """A model fitted by ``fit_masked_model``, with its encoded training data in ``trained_on``."""

    lexicon: Lexicon
    network: WindowNetwork
    word_counts: WordCounts
    trained_on: Encoded

    @property
    def class_counts(self) -> np.ndarray:
        """The number of tokens in each class."""
        return self.word_counts.class_counts


def fit_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train the network for one epoch.

    Documents are randomly assigned to shards, which are processed in rounds. In each round, every
    shard trains a replica of the network, and Spark averages the replicas weighted by token count.
    The result is independent of input partitioning. Null and empty texts contribute nothing.
    Duplicate rows are all counted but trained on once. Empty input yields an untrained model.
    """
    corpus = Corpus.of(docs)
    word_counts = WordCounts.of(corpus, config.embedded_words, config.class_words)
    lexicon = Lexicon.of(word_counts, config.tree_levels)
    encoded = Encoded.of(corpus, lexicon, word_counts)
    trees = lexicon.trees
    n_inputs = 1 + SHAPES + lexicon.embedded
    n_classes = len(trees.sizes)
    architecture = config.radius, config.dimensions, config.hidden_units
    network = WindowNetwork.untrained(
        n_inputs, n_classes, *architecture, config.seed, trees.n_vectors
    )
    shards_per_round = corpus.portions(config.shard_bytes * config.parts)
    shards = encoded.table.withColumn(
        "shard", shard_id(shards_per_round * config.parts)
    )
    for first_shard in range(0, shards_per_round * config.parts, shards_per_round):
        round_shards = shards.filter(
            col("shard").between(first_shard, first_shard + shards_per_round - 1)
        )
        weighted_sums = _sum_vectors(
            _train_replicas(round_shards, lexicon, network, config), shards_per_round
        )
        if weighted_sums is not None and weighted_sums[0]:
            network = network.with_weights(weighted_sums[1:] / weighted_sums[0])
    return MaskedModel(lexicon, network, word_counts, encoded)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each document by summing the log-probability of every word given its context.

    Adds the following columns, replacing any with the same name; other columns pass through:

    * ``n_tokens``: the number of words, delimited by ASCII whitespace
    * ``log_likelihood``: the sum, in nats. Out-of-vocabulary words map to one token per word shape
      in the rarest class.
    * ``pseudo_perplexity``: ``exp(-log_likelihood / n_tokens)``; lower is more predictable

    All rows are returned and scored on their text alone, regardless of ids or duplicates. Text that
    is null or has no words gets a log-likelihood of 0 and a null perplexity. Text is never
    truncated. Empty input yields empty output.
    """
    lexicon, network, word_counts, encoded = model
    if docs is not encoded.corpus.docs:
        encoded = Encoded.of(Corpus.of(docs), lexicon, word_counts)
    corpus, table = encoded

    def score_batch(tokens: pa.Array) -> pa.StructArray:
        sequences = lexicon.read(tokens)
        log_probs = network.log_probabilities(sequences)
        log_likelihoods = np.bincount(
            parent_indices(sequences.lengths), log_probs, len(tokens)
        ).astype(np.float64)
        return make_struct_array(
            n_tokens=sequences.lengths, log_likelihood=log_likelihoods
        )

    score_cols = compute_columns(
        lambda: score_batch, "n_tokens long, log_likelihood double", col("tokens")
    )
    scores = store(table.select("id", "variant", score_cols))
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    rows = corpus.beside(
        scores.withColumn("pseudo_perplexity", perplexity), _OUTPUT_COLUMNS
    )
    return rows.select("row.*", *_OUTPUT_COLUMNS)


def _train_replicas(
    shards: DataFrame, lexicon: Lexicon, network: WindowNetwork, config: TrainingConfig
) -> DataFrame:
    """Train one replica per shard, returning a ``vector`` of ``n_tokens * [1, *weights]`` for each."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("variant", "ascending")])
        shard_index = shard["shard"][0].as_py()
        sequences = lexicon.read(shard["tokens"])
        replica = network.trained(
            sequences, config.learning_rate, config.seed + shard_index
        )
        vector = len(sequences.inputs) * np.append(
            1, replica.flattened().astype(np.float64)
        )
        return pa.table({"slot": [shard_index], "vector": [vector.tobytes()]})

    return group_round_robin(shards, "shard").applyInArrow(
        train_shard, "slot long, vector binary"
    )


def _sum_vectors(vectors: DataFrame, n_slots: int) -> np.ndarray | None:
    """Sum vectors in up to ``n_slots`` consecutive slots by tree aggregation; ``None`` if empty."""

    def sum_group(group: pa.Table) -> pa.Table:
        total = (
            Texts.of(group["vector"])
            .data.view(np.float64)
            .reshape(len(group), -1)
            .sum(axis=0)
        )
        return pa.table({"slot": group["slot"][:1], "vector": [total.tobytes()]})

    while n_slots > 1:
        n_slots = -(-n_slots // _FAN_IN)
        grouped = vectors.withColumn("slot", col("slot") % n_slots).groupBy("slot")
        vectors = grouped.applyInArrow(sum_group, vectors.schema)
    rows = vectors.collect()
    return np.frombuffer(rows[0].vector) if rows else None
