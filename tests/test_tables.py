from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shelfcast.operators.upsert import upsert
from shelfcast.sources import scratch
from shelfcast.sources.logged_tables import KeyedTable, UpsertTable
from shelfcast.sources.tables import (
    BatchTable,
    MissingTableError,
    PartitionedTable,
    read_table,
    read_table_or_empty,
    replace_table,
)
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_dataframe,
    count_parquet_rows,
)

SCHEMA = "part int, key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.replace(
        make_dataframe(
            spark, [(1, "a", 1), (1, "b", 2), (2, "c", 3), (3, "d", 4)], SCHEMA
        )
    )
    return table


def test_reading_missing_table_raises_or_returns_empty(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nowhere"):
        read_table(spark, f"{tmp_path}/nowhere", SCHEMA)
    assert read_table_or_empty(spark, f"{tmp_path}/nowhere", SCHEMA).collect() == []


def test_corrupt_table_is_not_treated_as_empty(spark, tmp_path):
    # Synthetic, deliberately corrupt file content.
    (tmp_path / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table_or_empty(spark, str(tmp_path), SCHEMA).collect()


def test_replace_removes_stale_partitions(spark, table):
    table.replace(make_dataframe(spark, [(2, "x", 9)], SCHEMA))
    assert_same_rows(table.read(), [(2, "x", 9)])
    assert spark.read.parquet(table.path).count() == 1


def test_replace_preserves_non_partition_files(spark, table):
    notes_file = Path(table.path, "notes.txt")
    notes_file.write_text("mine")
    table.replace(make_dataframe(spark, [(2, "x", 9)], SCHEMA))
    assert notes_file.read_text() == "mine"


def test_failed_write_leaves_table_unchanged(spark, table):
    files_before = list_parquet_files(table.path)
    failing_df = table.read().withColumn("value", raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert list_parquet_files(table.path) == files_before


def test_merge_inserts_updates_and_deletes_only_specified_keys(spark, table):
    unaffected_files = list_parquet_files(f"{table.path}/part=3")
    keys_df = make_dataframe(
        spark, [(1, "a"), (2, "c"), (4, "e")], "part int, key string"
    )
    for _ in range(2):
        table.merge(make_dataframe(spark, [(1, "a", 10), (4, "e", 5)], SCHEMA), keys_df)
        assert_same_rows(
            table.read(), [(1, "a", 10), (1, "b", 2), (3, "d", 4), (4, "e", 5)]
        )
    assert list_parquet_files(f"{table.path}/part=3") == unaffected_files


def test_upsert_moves_updated_rows_across_partitions_and_rerun_is_noop(spark, table):
    updates_df = make_dataframe(
        spark, [(5, "c", 7), (5, "c", 6), (5, "d", None), (5, "new", None)], SCHEMA
    )
    upsert(table, updates_df, "key", ["value"])
    expected = [(1, "a", 1), (1, "b", 2), (5, "c", 7), (3, "d", 4), (5, "new", None)]
    assert_same_rows(table.read(), expected)
    files_before = list_parquet_files(table.path)
    upsert(table, updates_df, "key", ["value"])
    assert list_parquet_files(table.path) == files_before


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path)
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="lost"):
        replace_table(
            spark.range(1).select(raise_error("lost").cast("long").alias("id")), path
        )
    assert_same_rows(read_table(spark, path, "id bigint"), [(0,), (1,), (2,)])
    assert_same_rows(replace_table(spark.range(7, 8), path), [(7,)])
    assert_same_rows(replace_table(spark.range(0), path), [])


def test_keyed_table_changes_are_logged_then_compacted(spark, table):
    keyed_table = KeyedTable(table, ["part", "key"], max_pending=3)
    base_files = list_parquet_files(table.path)

    def merge(rows, keys):
        keyed_table.merge(
            make_dataframe(spark, rows, SCHEMA),
            make_dataframe(spark, keys, "part int, key string"),
        )

    merge([(1, "a", 10), (4, "e", 5)], [(1, "a"), (2, "c"), (4, "e")])
    merge([(1, "a", 11), (1, "a", 11)], [(1, "a"), (4, "e")])
    expected = [(1, "a", 11), (1, "a", 11), (1, "b", 2), (3, "d", 4)]
    assert_same_rows(keyed_table.read(), expected)
    assert base_files < list_parquet_files(table.path)
    merge([(2, "c", 6)], [(2, "c")])
    assert not keyed_table.pending()
    assert_same_rows(table.read(), [*expected, (2, "c", 6)])
    merge([(2, "c", 7)], [(2, "c")])
    keyed_table.replace(make_dataframe(spark, [(2, "c", 8)], SCHEMA))
    assert_same_rows(keyed_table.read(), [(2, "c", 8)])


def test_upsert_table_merge_writes_only_deduplicated_incoming_rows(spark, table):
    upsert_table = UpsertTable(table, "key", ["value"])
    base_files = list_parquet_files(table.path)
    upsert_table.merge(
        make_dataframe(
            spark, [(5, "c", 7), (5, "c", 6), (5, "d", None), (5, "e", 1)], SCHEMA
        )
    )
    assert (
        base_files < list_parquet_files(table.path)
        and count_parquet_rows(list_parquet_files(table.path) - base_files) == 3
    )
    expected = [(1, "a", 1), (1, "b", 2), (5, "c", 7), (3, "d", 4), (5, "e", 1)]
    assert_same_rows(upsert_table.read(), expected)
    upsert_table.compact()
    assert_same_rows(table.read(), expected)


def test_scratch_tables_are_deleted_on_release_or_exit(spark):
    with scratch.Scratch() as tables:
        first_df = tables.store(spark.range(3))
        second_df = tables.store(spark.range(3))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        tables.release(first_df)
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_scratch_scope_deletes_materialized_data_on_exit(spark):
    with scratch.scratch_scope():
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists()
    assert scratch.materialize(spark.range(3)).count() == 3


def test_append_with_same_batch_id_overwrites_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "log"), "id bigint")
    for batch_id, row_count in [(0, 2), (1, 5), (1, 1)]:
        batch_table.append(spark.range(row_count), batch_id)
    assert_same_rows(batch_table.read(), [(0,), (1,), (0,)])
    assert_same_rows(batch_table.read([1]), [(0,)])
    with pytest.raises(ValueError, match="folder name"):
        batch_table.append(spark.range(1), "a/b")


class StubSparkSession:
    def __init__(self, conf):
        self.conf = conf


def test_scratch_data_is_written_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_folder = Path(scratch.get_shared_folder(spark).removeprefix("file://"))
    assert all(str(shared_folder) in file for file in materialized_df.inputFiles())
    cluster_conf = {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.get_shared_folder(StubSparkSession(cluster_conf)) == "hdfs:///shared"


def test_shared_folder_config_is_required_outside_local_mode():
    assert scratch.get_shared_folder(
        StubSparkSession({"spark.master": "local[8]"})
    ).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(StubSparkSession({"spark.master": "yarn"}))
