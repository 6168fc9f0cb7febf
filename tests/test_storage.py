import shutil
from types import SimpleNamespace

import pytest

from kilowatch.errors import SettingsError
from kilowatch.operators.latest import keep_last
from kilowatch.session import session_settings, create_small_df
from kilowatch.storage import layers, scratch, tables, upsert
from kilowatch.storage.filesystem import exists
from tests.support.compare import assert_rows

SCHEMA = "key int, version int, part string"


def merge(spark, path, *rows):
    def deduplicate(combined_df):
        return keep_last(combined_df, ["key"], ["version"])

    return upsert.upsert(
        create_small_df(spark, rows, SCHEMA), str(path), "part", deduplicate
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    path = tmp_path / "table"
    merge(spark, path, (1, 1, "a"), (2, 5, "b"), (3, 1, "b"))
    unaffected_files = set((path / "part=a").iterdir())
    rewritten_df = merge(spark, path, (2, 4, "b"), (3, 2, "b"), (4, 1, "c"))
    assert_rows(rewritten_df, [(2, 5, "b"), (3, 2, "b"), (4, 1, "c")])
    assert set((path / "part=a").iterdir()) == unaffected_files
    assert not list((path / "_staging").iterdir())


def test_interrupted_upsert_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    path = tmp_path / "table"
    merge(spark, path, (1, 1, "a"), (2, 1, "a"))

    def delete_partition_and_fail(*_):
        shutil.rmtree(path / "part=a")
        raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upsert, "replace_partitions", delete_partition_and_fail)
        merge(spark, path, (2, 2, "a"))
    merge(spark, path, (1, 3, "a"))
    merge(spark, path, (5, 1, "b"))
    assert_rows(spark.read.parquet(str(path)), [(1, 3, "a"), (2, 2, "a"), (5, 1, "b")])


def layer_names(path):
    return {layer_dir.name.removeprefix("batches=") for layer_dir in path.iterdir()}


def test_compaction_deletes_only_layers_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "_FAN_IN", 2)
    monkeypatch.setattr(layers, "_GRACE_SECONDS", 0)

    def write_batches(batch_ids):
        table = layers.KeyedTable(str(tmp_path), SCHEMA, ["key"])
        for batch_id in batch_ids:
            table.add(
                create_small_df(spark, [(batch_id % 4, batch_id, "a")], SCHEMA),
                batch_id,
            )
        return table

    write_batches(range(2))
    table = write_batches(range(1, 7))
    assert layer_names(tmp_path) == {"0-0", "1-1", "0-3", "4-4", "5-5", "4-5", "6-6"}
    assert_rows(
        table.read(spark).select("key", "version"), [(0, 4), (1, 5), (2, 6), (3, 3)]
    )
    previous_df = table.matching(
        create_small_df(spark, [(2,), (2,), (9,)], "key int"), before=6
    )
    assert_rows(previous_df.select("key", "version"), [(2, 2)])


def test_snapshots_are_isolated_from_writes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "_FAN_IN", 2)
    table = layers.KeyedTable(str(tmp_path), SCHEMA, ["key"])
    snapshots = []
    for batch_id in range(5):
        table.add(create_small_df(spark, [(1, batch_id, "a")], SCHEMA), batch_id)
        snapshots.append(table.read(spark))
    assert [snapshot.first().version for snapshot in snapshots] == [0, 1, 2, 3, 4]


def test_uncommitted_layer_is_ignored_and_committed_layer_is_immutable(spark, tmp_path):
    table = layers.KeyedTable(str(tmp_path), SCHEMA, ["key"])

    def write_and_read(version, batch_id):
        table.add(create_small_df(spark, [(1, version, "a")], SCHEMA), batch_id)
        return table.read(spark).first().version

    assert [write_and_read(10, 0), write_and_read(11, 1), write_and_read(12, 1)] == [
        10,
        11,
        11,
    ]
    (tmp_path / "batches=1-1/_SUCCESS").unlink()
    assert table.read(spark).first().version == 10
    assert write_and_read(13, 1) == 13


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch.scratch_table(spark.range(3), "numbers") as df:
        files = df.inputFiles()
        total_df = scratch.checkpoint_and_clean_shuffle(df.groupBy().sum())
    assert files and not any(exists(spark, file) for file in files)
    assert_rows(total_df, [(3,)])


def test_only_checkpoints_created_in_context_are_deleted_on_failure(spark):
    outer_df = scratch.checkpointed(spark.range(3))
    with pytest.raises(OSError, match="lost"), scratch.temporary_checkpoints():
        inner_df = scratch.checkpointed(outer_df.groupBy().sum())
        assert_rows(inner_df, [(3,)])
        files = inner_df.inputFiles()
        raise OSError("the machine was lost")
    assert files and not any(exists(spark, file) for file in files)
    assert scratch.checkpointed(outer_df).count() == 3


def test_read_table_returns_empty_df_for_missing_table(spark, tmp_path):
    assert tables.read_table(spark, f"{tmp_path}/absent", SCHEMA).count() == 0


def test_scratch_folders_use_configured_checkpoint_dir(spark):
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    session.sparkContext = SimpleNamespace(
        getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    first, second = (scratch.new_folder(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_on_context_exit(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in keys]
    with session_settings(spark, dict.fromkeys(keys, "77")):
        assert [spark.conf.get(key) for key in keys] == ["77", "77"]
    assert [spark.conf.get(key, None) for key in keys] == original_values
