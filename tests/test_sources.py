"""Tests for file I/O, scratch directories and table storage."""

from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    uuid,
)
from pyspark.sql.types import LongType

from articlemill.operators.parsing import parse_lines
from articlemill.plans import exchange
from articlemill.runtime.scratch import new_scratch_folder, get_scratch_root
from articlemill.runtime.session import settings
from articlemill.runtime.storage import Storage
from articlemill.schemas import ARTICLE, COUNTED_ARTICLE, TABLES, TEXT, build_schema
from articlemill.sources import single_file
from articlemill.sources.json_lines import read_json_lines, write_json_lines
from articlemill.sources.line_numbers import numbered_lines, with_line_numbers
from articlemill.sources.outputs import write_splits
from articlemill.sources.single_file import write_single_file
from articlemill.sources.tables import (
    VARIED_TEXT_TASK_BYTES,
    read_table,
    repartition_if_needed,
)
from articlemill.sources.versioned import VersionedTable
from tests.helpers import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    read_records,
    collect_rows,
    read_table_rows,
)


def test_second_write_overwrites_existing_records(
    spark, sample_root, awkward_root, tmp_path
):
    exchange.json_round_trip(spark, sample_root, tmp_path)
    stored_df = exchange.json_round_trip(spark, awkward_root, tmp_path)
    assert_same_rows(stored_df, read_table_rows(awkward_root, "articles"))


def test_write_preserves_schema_of_all_null_columns(spark, tmp_path):
    null_rows = [dict.fromkeys(ARTICLE.names)] * 2
    stored_df = write_json_lines(
        spark.createDataFrame(null_rows, ARTICLE), str(tmp_path / "out")
    )
    assert (stored_df.schema, collect_rows(stored_df)) == (ARTICLE, null_rows)


def test_very_long_text_is_parsed_and_round_trips(spark, tmp_path):
    length = 21_000_000
    line = concat(lit('{"article_text": ["'), repeat(col("letter"), length), lit('"]}'))
    parsed_df = parse_lines(
        spark.createDataFrame([("a",)], ["letter"]).select(line.alias("line"))
    )
    stored_df = write_json_lines(parsed_df.select(ARTICLE.names), str(tmp_path / "out"))
    assert stored_df.select(F.length(col("article_text")[0])).first()[0] == length


def test_write_splits_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for split in ("test", "train"):
            stored_df = write_splits(
                spark.range(1).withColumn("split", lit(split)), str(tmp_path)
            )
    assert collect_rows(stored_df) == [{"id": 0, "split": "train"}]


def test_malformed_record_in_intermediate_file_raises(spark, tmp_path):
    (tmp_path / "cut.txt").write_text('{"article_id": "a"}\n{"article_id": "cut o')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json_lines(spark, str(tmp_path / "cut.txt"), ARTICLE).collect()


def test_lines_are_numbered_across_blocks_and_files(spark, tmp_path):
    files = {"a": range(1, 3001), "b": range(3001, 3005), "c": range(3005, 4000)}
    for name, numbers in files.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    expected = [(number, str(number)) for number in range(1, 4000)]
    small_block_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, small_block_conf):
        lines_df = spark.read.text(str(tmp_path))
        assert (
            sorted(map(tuple, with_line_numbers(lines_df, "line_no").collect()))
            == expected
        )
        with numbered_lines(lines_df, "line_no") as numbered_df:
            assert sorted(map(tuple, numbered_df.collect())) == expected
            assert "Exchange hashpartitioning" not in get_physical_plan(numbered_df)
    with pytest.raises(Exception, match="other blocks"):
        numbered_df.select("line_no").collect()


@pytest.mark.parametrize("streamed_bytes", [0, 10**9])
def test_single_file_preserves_partition_order(spark, tmp_path, streamed_bytes):
    path = tmp_path / "with space" / "numbers.json"
    write_single_file(spark.range(3), str(path))
    write_single_file(
        spark.range(0, 5000, numPartitions=12), f"file://{path}", streamed_bytes
    )
    assert [record["id"] for record in read_records(path)] == list(range(5000))
    assert list(path.parent.iterdir()) == [path]


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    path = tmp_path / "kept.json"
    path.write_text("earlier\n")
    failing_df = spark.range(0, 5, numPartitions=1).select(lit(1) / (col("id") - 3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_single_file(failing_df, str(path))
    assert (path.read_text(), list(tmp_path.iterdir())) == ("earlier\n", [path])


def test_export_writes_full_records_to_single_file_in_index_order(
    spark, awkward_root, tmp_path
):
    index_df = exchange.export_sorted_single_file(
        spark, awkward_root, tmp_path
    ).orderBy("line_no")
    [file] = tmp_path.iterdir()
    records = select_columns(read_records(file), *COUNTED_ARTICLE.names)
    assert_same_rows(records, read_table_rows(awkward_root, "counted_articles"))
    assert select_columns(records, *index_df.columns[1:]) == collect_rows(
        index_df.drop("line_no")
    )


def test_sharding_preserves_rows_and_colocates_them_by_article(
    spark, data_root, tmp_path
):
    exchange.shard_by_article(spark, data_root, tmp_path, shards=9)
    assignments = collect_rows(
        exchange.shard_by_article(spark, data_root, tmp_path, shards=7)
    )
    written = pq.read_table(
        tmp_path / "shards" / "article_sections.parquet"
    ).to_pylist()
    sections = read_table_rows(data_root, "article_sections")
    assert_same_rows(
        select_columns(written, *TABLES["article_sections"].names), sections
    )
    row_counts = Counter(
        (record.get("article_id"), record["shard"]) for record in written
    )
    assert {
        (row["article_id"], row["shard"]): row["row_count"] for row in assignments
    } == row_counts
    assert len(assignments) == len({row["article_id"] for row in sections})
    ids_per_shard = Counter(row["shard"] for row in assignments)
    assert set(ids_per_shard) <= set(range(7))
    assert all(
        id_count <= 2 * len(assignments) / 7 for id_count in ids_per_shard.values()
    )


def test_storage_refuses_to_delete_unmanaged_directories(spark, tmp_path):
    with pytest.raises(ValueError, match="left alone"):
        Storage(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_folder(spark) != new_scratch_folder(spark)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_settings_are_restored(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "articlemill.unset": "x"}
    with settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_repartitions_only_scans_with_insufficient_parallelism(
    spark, awkward_root, large_root
):
    small_df = read_table(spark, awkward_root, "documents")
    assert (
        repartition_if_needed(small_df, task_bytes=VARIED_TEXT_TASK_BYTES) is small_df
    )
    single_row_group_df = read_table(spark, large_root, "documents")
    repartitioned_df = repartition_if_needed(
        single_row_group_df, task_bytes=VARIED_TEXT_TASK_BYTES
    )
    num_partitions = repartitioned_df.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 4)


class TestVersionedTable:
    SCHEMA = build_schema(name=TEXT, value=LongType())

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["name"], max_changes=2
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: spark.createDataFrame(values.items(), self.SCHEMA)

    def test_upserts_and_compaction_keep_latest_row_per_key(self, open_table, rows):
        table, expected = open_table(), {}
        assert (table.version(), table.read().collect()) == (None, [])
        for version in range(7):
            changes = {"every_time": version, f"key_{version % 4}": -version}
            table.upsert(version, rows(**changes))
            expected |= changes
            assert sorted(map(tuple, open_table().read().collect())) == sorted(
                expected.items()
            )

    def test_repeated_or_stale_version_is_ignored(self, open_table, rows):
        open_table().upsert(5, rows(a=1))
        open_table().upsert(5, rows(a=2))
        open_table().replace(4, rows(b=3))
        assert dict(open_table().read().collect()) == {"a": 1}

    def test_uncommitted_version_is_ignored_and_can_be_retried(
        self, open_table, rows, tmp_path
    ):
        open_table().upsert(1, rows(a=1))
        (tmp_path / "2-whole-stopped").mkdir()
        (tmp_path / "2-whole-stopped" / "part-0.parquet").write_text("not finished")
        assert open_table().version() == 1
        open_table().upsert(2, rows(b=2))
        assert dict(open_table().read().collect()) == {"a": 1, "b": 2}

    def test_cleanup_deletes_only_old_versions_from_same_run(
        self, open_table, rows, tmp_path
    ):
        open_table().replace(0, rows(a=0))
        table = open_table()
        for version in range(1, 5):
            table.replace(version, rows(a=version))
        assert sorted(folder.name[0] for folder in tmp_path.iterdir()) == [
            "0",
            "3",
            "4",
        ]


def test_single_file_uses_native_concat_when_supported(spark, tmp_path, monkeypatch):
    class NativeConcatStorage(Storage):
        """Expose the raw local file system, which supports concat, under a custom scheme."""

        def scheme(self, path):
            return "other"

        def _resolve(self, path):
            fs, hadoop_path = super()._resolve(path)
            return fs.getRawFileSystem(), hadoop_path

        def copy_together(self, parts, path):
            assert not parts
            super().copy_together(parts, path)

    monkeypatch.setattr(single_file, "Storage", NativeConcatStorage)
    write_single_file(
        spark.range(0, 5000, numPartitions=12), str(tmp_path / "all.json"), 0
    )
    assert [record["id"] for record in read_records(tmp_path / "all.json")] == list(
        range(5000)
    )


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    article_id = greatest("id", lit(20_000)).cast("string").alias("article_id")
    sections = spark.range(30_000).select(article_id, uuid().alias("section_text"))
    sections.repartition(8).write.parquet(str(tmp_path / "article_sections.parquet"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        assignments_df = exchange.shard_by_article(spark, tmp_path, tmp_path, shards=4)
    skewed_shard = assignments_df.filter("row_count > 1").first().shard
    shard_dir = (
        tmp_path / "shards" / "article_sections.parquet" / f"shard={skewed_shard}"
    )
    assert len(list(shard_dir.glob("part-*"))) > 1
