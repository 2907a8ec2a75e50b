"""Token totals by tokenizer version, source and language, kept current by signed changes."""

import json
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    grouping_id,
    lit,
    raise_error,
    when,
)

from articlemill.llm.frames import add_columns, text_column
from articlemill.llm.texts import make_struct_array
from articlemill.llm.token_ids import (
    DEFAULT_TOKENIZER,
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    ByteVocabulary,
    WordEncoder,
)
from articlemill.runtime.storage import Storage, join

INSERT = "insert"
REVISE = "revise"
DELETE = "delete"

_GROUP_FIELDS = {"tokenizer": "string", "source": "string", "lang": "string"}
_METRIC_FIELDS = {"n_docs": "long", "n_tokens": "long"}
_TOTAL_FIELDS = _GROUP_FIELDS | _METRIC_FIELDS
_ENTRY_FIELDS = {"doc_id": "long"} | _TOTAL_FIELDS


def count_tokens(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add the columns ``n_tokens`` and ``tokenizer`` (the file's name and content hash).

    Existing columns with these names are replaced; other columns pass through. Texts are never
    truncated, and a null text has zero tokens.
    """
    vocabulary = ByteVocabulary.read(tokenizer)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_token_counter() -> Callable[[pa.Array], pa.StructArray]:
        encoder = WordEncoder(broadcast_vocabulary.value)
        return lambda column: make_struct_array(
            n_tokens=encoder.encode(column).lengths // ID_TYPE.itemsize
        )

    counted = add_columns(
        docs, make_token_counter, "n_tokens long", text_column(), ENCODING_CHUNK_BYTES
    )
    return counted.withColumn("tokenizer", lit(vocabulary.version))


class _CommitRecord(NamedTuple):
    """The ledger state at a commit: all batch names so far, and the journal and totals folders."""

    batches: list[str]
    journal: list[str]
    totals: list[str]


class TokenLedger:
    """A journal of signed entries and their running totals, stored under ``path``.

    Each batch writes its entries and the updated totals (previous totals plus its entries) to new
    folders, then commits by publishing a numbered commit record with one atomic rename. An
    interrupted batch therefore has no effect, and replaying a committed batch name is a no-op.
    If two writers race, one fails and can retry.

    A batch's entries are aggregated per document and sorted by id. A hot key therefore produces
    few entries, and a batch scans only the id range that it deletes or revises.

    Null is a valid source, language or id. Null counts are treated as 0, and extra columns are
    ignored. An empty batch is recorded but leaves the totals unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, max_journal_folders: int = 32):
        self._spark = spark
        self._path = path
        self._max_journal_folders = max_journal_folders
        self._storage = Storage(spark)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return self._state().batches

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``tokenizer``, ``source`` and ``lang``.

        Groups where both are 0 are omitted.
        """
        return self._read(self._state().totals, _TOTAL_FIELDS)

    def rollup(self) -> DataFrame:
        """Return ``totals`` plus sums across sources, languages and both, labelled by ``level``."""
        grouping_sets = [
            ["tokenizer", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        levels = array(*map(lit, ["source and lang", "source", "lang", "all"]))
        level = levels[grouping_id().cast("int")].alias("level")
        return (
            self.totals()
            .groupingSets(grouping_sets, *_GROUP_FIELDS)
            .agg(level, *_metric_sums())
        )

    def apply(self, batch_name: str, changes: DataFrame) -> bool:
        """Commit document changes with their token counts; return whether the batch was new.

        The ``change`` column selects the operation. ``insert`` adds the row without deduplication.
        ``delete`` reverses any entries from earlier batches for the row's ``doc_id`` and
        ``tokenizer``. ``revise`` does both (an upsert), so it can also move a document to another
        source or language.
        """
        if batch_name in (state := self._state()).batches:
            return False
        change_type = col("change")
        validated_type = when(
            change_type.isin(INSERT, REVISE, DELETE), change_type
        ).otherwise(raise_error(concat_ws(" ", lit("unknown change"), change_type)))
        changes = _cast_to_ledger_schema(
            changes.withColumn("n_docs", lit(1)), validated_type.alias("change")
        )
        with self._storage.staging_folder(self._path) as folder:
            changes.write.parquet(path := join(folder, "changes"))
            changes = self._spark.read.schema(changes.schema).parquet(path)
            additions = changes.filter(change_type != DELETE).drop("change")
            reversals = self._reversals(state, changes.filter(change_type != INSERT))
            self._commit(state, batch_name, additions.unionByName(reversals))
        return True

    def post(self, batch_name: str, entries: DataFrame) -> bool:
        """Like ``apply``, but for entries whose ``n_docs`` and ``n_tokens`` are signed deltas.

        No journal lookup is needed, so the cost scales with the batch size.
        """
        if batch_name in (state := self._state()).batches:
            return False
        self._commit(state, batch_name, _cast_to_ledger_schema(entries))
        return True

    def _reversals(self, state: _CommitRecord, changes: DataFrame) -> DataFrame:
        journal = self._read(state.journal, _ENTRY_FIELDS).filter(_in_id_range(changes))
        keys = changes.select("doc_id", "tokenizer").distinct()
        join_condition = [journal[name].eqNullSafe(keys[name]) for name in keys.columns]
        balances = _aggregate_by_document(
            journal.join(keys, join_condition, "left_semi")
        )
        return balances.withColumns({name: -col(name) for name in _METRIC_FIELDS})

    def _commit(
        self, state: _CommitRecord, batch_name: str, entries: DataFrame
    ) -> None:
        journal = [*state.journal, self._write_entries(entries)]
        deltas = self._read(journal[-1:], _ENTRY_FIELDS).drop("doc_id")
        totals = _aggregate_net_totals(
            self._read(state.totals, _TOTAL_FIELDS).unionByName(deltas),
            list(_GROUP_FIELDS),
        )
        if len(journal) > self._max_journal_folders:
            journal = [self._write_entries(self._read(journal, _ENTRY_FIELDS))]
        new_state = _CommitRecord(
            [*state.batches, batch_name], journal, [self._write("totals", totals)]
        )
        commit_path = join(self._path, "commits", f"{len(new_state.batches):010d}.json")
        self._storage.write(commit_path, json.dumps(new_state._asdict()), replace=False)

    def _state(self) -> _CommitRecord:
        commit_files = self._storage.entries(join(self._path, "commits"))
        if not commit_files:
            return _CommitRecord([], [], [])
        return _CommitRecord(
            **json.loads(self._storage.read_text(commit_files[-1].path))
        )

    def _read(self, folders: Sequence[str], columns: dict[str, str]) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(join(self._path, f) for f in folders)
        )

    def _write_entries(self, entries: DataFrame) -> str:
        return self._write(
            "entries", _aggregate_by_document(entries).sortWithinPartitions("doc_id")
        )

    def _write(self, label: str, df: DataFrame) -> str:
        folder = self._storage.new_folder(self._path, label)
        df.write.parquet(folder)
        return posixpath.basename(folder)


def _cast_to_ledger_schema(df: DataFrame, *extra_columns: Column) -> DataFrame:
    typed = df.select(
        *(col(name).cast(dtype) for name, dtype in _ENTRY_FIELDS.items()),
        *extra_columns,
    )
    return typed.fillna(0, list(_METRIC_FIELDS))


def _in_id_range(changes: DataFrame) -> Column:
    """Build a pushdown filter covering every id in ``changes``. Empty input matches nothing."""
    doc_id = col("doc_id")
    id_stats = changes.agg(F.min(doc_id), F.max(doc_id), count_if(doc_id.isNull()))
    min_id, max_id, null_count = id_stats.first()
    return doc_id.between(lit(min_id), lit(max_id)) | (
        doc_id.isNull() & lit(null_count > 0)
    )


def _aggregate_by_document(entries: DataFrame) -> DataFrame:
    return _aggregate_net_totals(entries, ["doc_id", *_GROUP_FIELDS])


def _metric_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_FIELDS]


def _aggregate_net_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the entries by key, dropping groups that net to zero."""
    sums = entries.groupBy(*keys).agg(*_metric_sums())
    return sums.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
