"""Tests for batch tables, keyed tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerlens.plans.frames import run_concurrently
from ledgerlens.plans.scratch import (
    ScratchTable,
    discarding_intermediates,
    get_scratch_root,
)
from ledgerlens.sources.batches import BatchTable, KeyedTable
from ledgerlens.sources.publication import StagedOutput
from tests.support import assert_rows_equal, collect_rows


def test_commit_is_idempotent_per_label(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "id bigint")
    assert collect_rows(table.read()) == []
    assert table.commit("first", spark.range(3)) == 3
    snapshot_df = table.read()
    assert table.commit("first", spark.range(9)) == 3
    assert table.commit("second", spark.range(3, 5)) == 2
    assert sorted(collect_rows(table.read())) == [(n,) for n in range(5)]
    assert snapshot_df.count() == 3


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    def fail():
        raise OSError("connection lost")

    table = BatchTable(spark, str(tmp_path / "t"), "id bigint")
    table.commit("first", spark.range(1))
    with pytest.raises(OSError):
        table.commit("second", spark.range(5), check=fail)
    assert table.read().count() == spark.read.parquet(table.folder.path).count() == 1
    assert table.commit("second", spark.range(5)) == 5


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path), "id bigint").commit("../x", spark.range(1))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    def make_df(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value)")

    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_changes=2
    )
    table.upsert("1", make_df("('a', 1), ('b', 1), ('c', 1), (NULL, 1)"))
    table.upsert("2", make_df("('a', 2), (NULL, 2)"))
    stale_df = table.read().filter("key IS DISTINCT FROM 'a'")
    assert table.replace("3", stale_df, make_df("('c', 1), ('d', 3), (NULL, 2)")) == 2
    table.upsert("4", make_df("('d', 4)"))
    table.upsert("2", make_df("('a', 9)"))
    assert_rows_equal(
        collect_rows(table.read()), [("a", 2), ("c", 1), ("d", 4), (None, 2)]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = ScratchTable(spark.range(4))
    assert Path(table.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert table.count == table.rows.count() == 4
    table.discard()
    assert not Path(table.path).exists() and Path(table.path).parent.exists()


def test_discarding_intermediates_deletes_only_tables_created_in_scope(spark):
    outer_table = ScratchTable(spark.range(1))
    with discarding_intermediates():
        inner_tables = run_concurrently(
            spark, {"in a thread": lambda: ScratchTable(spark.range(1))}
        )
    assert (
        Path(outer_table.path).exists()
        and not Path(inner_tables["in a thread"].path).exists()
    )


def test_staged_output_publishes_atomically_and_refuses_to_overwrite(spark, tmp_path):
    output_dir = tmp_path / "results"
    StagedOutput(spark, str(output_dir)).write("abandoned", spark.range(1))
    assert not output_dir.exists()
    output = StagedOutput(spark, str(output_dir))
    output.write("numbers", spark.range(2))
    assert output.publish()["numbers"].count() == 2
    assert [path.name for path in output_dir.iterdir()] == ["numbers"]
    with pytest.raises(FileExistsError):
        StagedOutput(spark, str(output_dir))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
