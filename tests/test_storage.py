import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tallyhouse.plans.compaction import compact
from tallyhouse.storage.batches import BatchTable, KeyedTable, SnapshotTable
from tallyhouse.storage.scratch import scratch_root, scratch_scope, stage
from tallyhouse.storage.tables import DatePartitionedTable
from tallyhouse.streaming.first_rows import FirstRowTable
from tests.builders import Stop, make_df, march_date, stop

DATED_SCHEMA = "key string, business_date date"
KEY_VALUE_SCHEMA = "key string, value int"


def create_dated_df(spark, **days):
    return make_df(
        spark, DATED_SCHEMA, [(key, march_date(day)) for key, day in days.items()]
    )


def keys(table) -> str:
    return "".join(sorted(row.key for row in table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table [1]"), StructType.fromDDL(DATED_SCHEMA)
    )
    table.replace(create_dated_df(spark, a=1, b=1, c=2, d=3))
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    assert (
        keys(
            DatePartitionedTable(
                spark, str(tmp_path / "new"), StructType.fromDDL(DATED_SCHEMA)
            )
        )
        == ""
    )


def test_replace_drops_other_partitions_even_in_dynamic_overwrite_mode(
    spark, table, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(create_dated_df(spark, z=1))
    assert keys(table) == "z"


def test_replace_rejects_non_table_directory(spark, table, tmp_path):
    with pytest.raises(FileExistsError, match="not replaced"):
        DatePartitionedTable(spark, str(tmp_path), table.schema).replace(
            create_dated_df(spark, z=1)
        )
    assert keys(table) == "abcd"


def test_delete_rewrites_or_empties_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = set(tmp_path.glob("*/business_date=2025-03-03/*"))
    table.delete(create_dated_df(spark, a=1, c=2), "key")
    assert keys(table) == "bd"
    assert (
        unaffected_files
        and set(tmp_path.glob("*/business_date=2025-03-03/*")) == unaffected_files
    )


def test_recover_completes_interrupted_rewrite_exactly_once(spark, table, monkeypatch):
    def drop_partition_and_fail(*_, **__):
        DatePartitionedTable.overwrite_dates(
            table, create_dated_df(spark), emptied=[march_date(1)]
        )
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "overwrite_dates", drop_partition_and_fail)
        table.delete(create_dated_df(spark, a=1), "key")
    assert keys(table) == "cd"
    table.recover()
    table.append(create_dated_df(spark, e=1))
    table.recover()
    assert keys(table) == "bcde"


def test_rewrite_interrupted_during_staging_leaves_table_unchanged(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table.files, "rename", stop)
        table.delete(create_dated_df(spark, a=1), "key")
    table.recover()
    assert keys(table) == "abcd"


def test_append_ignores_uncommitted_files_from_failed_write(spark, table, tmp_path):
    table_dir = tmp_path / "table [1]"
    partition = "business_date=2025-03-02"
    shutil.copytree(
        table_dir / partition,
        table_dir / "_temporary/0/task_1_0001_m_000000" / partition,
    )
    for temp_file in (table_dir / "_temporary").rglob("*.parquet"):
        temp_file.rename(temp_file.with_name("part-left-behind.parquet"))
    table.append(create_dated_df(spark, e=2))
    assert keys(table) == "abcde"


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    for batch_id, key in [(0, "a"), (1, "x"), (1, "b")]:
        table.write(make_df(spark, KEY_VALUE_SCHEMA, [(key, 0)]), batch_id)
    assert keys(table) == "ab"
    assert table.read(before=1).count() == 1


def test_read_skips_incomplete_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    for batch_id, key in enumerate("ab"):
        table.write(make_df(spark, KEY_VALUE_SCHEMA, [(key, 0)]), batch_id)
    (tmp_path / "batch_id=2").mkdir()
    assert keys(table) == "b"


def test_keyed_table_keeps_latest_row_per_key_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_every=2,
    )
    batches = [
        [("a", 0), ("b", 0), (None, 0)],
        [("b", 1)],
        [("c", 2)],
        [(None, 3), ("c", None)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows), batch_id)
    assert dict(table.read().collect()) == {"a": 0, "b": 1, "c": None, None: 3}
    batch_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batch_dirs == {"batch_id=2", "batch_id=3"}


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    previous_writer, writer = (
        SnapshotTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
        for _ in "12"
    )
    for batch_id in range(8):
        (writer if batch_id else previous_writer).write(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id
        )
    assert sorted(batch_dir.name[-1] for batch_dir in tmp_path.iterdir()) == list(
        "04567"
    )


def test_first_row_table_compacts_without_data_loss_after_partial_writes(
    spark, tmp_path
):
    ddl = "order_id string, source_path string, row_number_in_file long"
    table = FirstRowTable(
        spark, str(tmp_path), StructType.fromDDL(ddl), ["row_number_in_file"]
    )
    table.versions.compact_every, expected = 3, {}
    for batch_id in range(10):
        (tmp_path / f"batch_id={batch_id}").mkdir()
        (tmp_path / f"batch_id={batch_id}/part-torn.parquet").write_text(
            "made up: half a file"
        )
        assert {row[0]: row[2] for row in table.read().collect()} == expected
        incoming = {f"new {batch_id}": 0, "displacing": -batch_id, "repeated": batch_id}
        batch_df = make_df(
            spark,
            ddl,
            [(key, "file", row_number) for key, row_number in incoming.items()],
        )
        table.upsert(batch_df, batch_df, batch_id)
        expected |= incoming | {"repeated": 0}
        assert (
            len(table.versions.batch_ids()) <= 3 and len(list(tmp_path.iterdir())) <= 6
        )
    assert sorted(table.changes(9).collect()) == [(-9, 1), (-8, -1), (0, 1)]
    assert table.read().count() == len(expected)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, table, monkeypatch
):
    for key in "xyz":
        table.append(create_dated_df(spark, **{key: 1, key.upper(): 2}))
    unaffected_files = [path for path in table.read().inputFiles() if "03-03" in path]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "overwrite_dates", stop)
        compact(table)
    table.recover()
    table.append(create_dated_df(spark, w=1))
    assert compact(table) == [march_date(1)]
    assert (keys(table), len(table.read().inputFiles())) == ("XYZabcdwxyz", 3)
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert compact(table) == []


def test_large_partition_is_compacted_toward_target_file_size(spark, table):
    df = spark.range(0, 4000, 1, 40).selectExpr(
        "md5(string(id)) key", "DATE '2025-03-09'"
    )
    df = df.toDF("key", "business_date")
    DatePartitionedTable(spark, table.path, table.schema, gather=False).replace(df)
    assert compact(table, target_bytes=30_000) == [march_date(9)]
    assert (
        2 <= len(table.read().inputFiles()) <= 6
        and table.read().distinct().count() == 4000
    )
    assert compact(table, target_bytes=30_000) == []


def test_scratch_scope_removes_only_data_staged_inside_it(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        stage(outer_scope_df)
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_scope_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
