"""Tests for file I/O, scratch directories and warehouse tables. The malformed files are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from opsloom.sources import files
from opsloom.sources.filesystem import SharedPath
from opsloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from tests.support import assert_same_rows, get_physical_plan, settings

SCHEMA = "id int, note string"


@pytest.fixture
def notes(spark, warehouse):
    table = warehouse.table("notes")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    return table


@pytest.mark.parametrize(
    "write, read",
    [
        (files.write_csv, files.read_csv),
        (files.write_json_lines, files.read_json_lines),
    ],
)
def test_file_round_trip_preserves_edge_case_strings(spark, tmp_path, write, read):
    texts = [
        None,
        " ",
        " padded ",
        'a,"b"',
        '"',
        "one\ntwo\r\nthree\r",
        "back\\slash\\",
        "#hash",
        "été 👍",
        "note",
        "x" * 200_000,
    ]
    rows = [*enumerate(texts), (None, None), (None, None)]
    write(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    assert_same_rows(read(spark, str(tmp_path / "out"), SCHEMA), rows)


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,note\r\n1,a\r\n2,""\r\n')
    assert_same_rows(
        files.read_csv(spark, str(tmp_path / "in.csv"), SCHEMA), [(1, "a"), (2, None)]
    )


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    rows = [(row_id, f'a, "note" {row_id}') for row_id in range(2_000)]
    files.write_csv(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), path := str(tmp_path / "out")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        multiline_df, single_line_df = (
            files.read_csv(spark, path, SCHEMA, single_line)
            for single_line in (False, True)
        )
        assert (
            multiline_df.rdd.getNumPartitions() == 1
            and single_line_df.rdd.getNumPartitions() > 5
        )
        assert_same_rows(single_line_df, rows)


@pytest.mark.parametrize("content", [None, "", "id,note\n"])
def test_read_optional_csv_allows_missing_or_empty_file(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "in.csv").write_text(content)
    df = files.read_optional_csv(spark, str(tmp_path / "in.csv"), SCHEMA)
    assert df.dtypes == [("id", "int"), ("note", "string")] and df.collect() == []


@pytest.mark.parametrize(
    "content", ["id,note\n1,a,extra\n", "id,note\nseven,a\n", "note,id\n1,2\n"]
)
def test_read_optional_csv_fails_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_optional_csv(spark, str(tmp_path / "in.csv"), SCHEMA).collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_reader_keeps_snapshot_when_table_is_replaced(notes):
    snapshot_df = notes.read()
    assert_same_rows(notes.replace(snapshot_df.filter("id = 1")), [(1, "a")])
    assert snapshot_df.count() == 3
    assert [Path(folder).name for folder in notes.superseded()] == ["00000001-full"]


def test_failed_write_leaves_table_unchanged_and_writable(notes):
    with pytest.raises(Exception, match="stopped"):
        notes.update({"note": raise_error("stopped")}, where=col("id") == 2)
    assert_same_rows(notes.read(), [(1, "a"), (2, "b"), (None, "c")])
    assert notes.update({"note": lit("z")}).filter("note = 'z'").count() == 3


def test_update_uses_original_values_and_skips_rows_with_null_predicate(notes):
    updated_df = notes.update(
        {"id": col("id") + 10, "note": col("id")}, where=col("id") < 2
    )
    assert_same_rows(updated_df, [(11, "1"), (2, "b"), (None, "c")])


def test_append_resolves_columns_by_name_and_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table("notes")
    table.replace(files.create_empty_df(spark, SCHEMA))
    for batch_id in ("first", "first", "second"):
        table.append(
            spark.createDataFrame([(batch_id, 1)], "note string, id int"), batch_id
        )
    table.compact()
    table.append(table.read(), "second")
    table.append(spark.createDataFrame([(7,)], "id int"))
    assert_same_rows(table.read(), [(1, "first"), (1, "second"), (7, None)])
    with pytest.raises(ValueError, match="surprise"):
        table.append(spark.createDataFrame([(7,)], "surprise int"))


def test_failed_append_is_not_committed_and_can_be_retried(notes):
    with pytest.raises(Exception, match="stopped"):
        notes.append(
            notes.read().withColumn("note", raise_error("stopped").cast("string")),
            "batch-1",
        )
    assert notes.read().count() == 3
    for _ in range(2):
        notes.append(notes.read(), "batch-1")
    assert notes.read().count() == 6


def test_append_filesystem_calls_do_not_grow_with_batch_count(notes, monkeypatch):
    single_row_df = notes.read().limit(1)
    fs_calls = []

    def make_spy(name):
        method = getattr(SharedPath, name)
        return lambda *args: fs_calls.append((name, result := method(*args))) or result

    def trace_append(batch_id):
        fs_calls.clear()
        notes.append(single_row_df, batch_id)
        return list(fs_calls)

    for name in ("exists", "children", "read_text", "create_text"):
        monkeypatch.setattr(SharedPath, name, make_spy(name))
    *_, baseline_calls = map(trace_append, ["stream-0", "stream-1", "stream-2"])
    appends_dir = Path(notes.folders()[-1]).parent
    for batch_number in range(3, 1_500):
        (appends_dir / f"stream-{batch_number}.0").mkdir()
        (appends_dir / f"stream-{batch_number}.0.json").write_text("{}")
    assert (
        trace_append("stream-1500") == baseline_calls and len(notes.folders()) == 1_502
    )


def test_add_column_is_idempotent_and_does_not_rewrite_data(notes):
    original_files = set(notes.read().inputFiles())
    notes.add_column("score", "double")
    notes.add_column("score", "string")
    assert notes.read().dtypes[2:] == [("score", "double")]
    assert_same_rows(notes.read().select("score"), [(None,)] * 3)
    assert original_files <= set(notes.read().inputFiles())


def test_partitioned_table_supports_pruning_and_preserves_column_order(spark, notes):
    notes.replace(notes.read(), partition_by=["id"])
    assert notes.read().columns == ["id", "note"]
    assert "PartitionFilters: [isnotnull(id" in get_physical_plan(
        notes.read().filter("id = 1")
    )
    notes.append(spark.createDataFrame([(1, "d")], SCHEMA))
    assert_same_rows(notes.read().filter("id = 1"), [(1, "a"), (1, "d")])


def test_reading_missing_table_raises_file_not_found(warehouse):
    assert not warehouse.table("nothing").exists()
    with pytest.raises(FileNotFoundError, match="nothing"):
        warehouse.table("nothing").read()
