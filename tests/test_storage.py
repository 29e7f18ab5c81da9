from pathlib import Path
from types import SimpleNamespace

import pytest

from loanloom.operators.merge import KeyedTable
from loanloom.session import run_concurrently
from loanloom.sources import stored_table
from loanloom.sources.files import DocumentLog, exists
from loanloom.sources.scratch import interim_scope, materialize, resolve_work_folder
from loanloom.sources.stored_table import StoredTable
from tests.helpers import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key LONG, version LONG")


def make_keyed_table(table):
    return KeyedTable(table, ["key"], "version DESC NULLS LAST")


def test_log_rejects_duplicate_versions_and_returns_highest(spark, tmp_path):
    log = DocumentLog(spark, str(tmp_path / "log"))
    assert log.latest() is None
    for version in (9, 100, 20):
        log.put(version, {"n": version})
    with pytest.raises(FileExistsError):
        log.put(100, {})
    assert log.latest() == {"n": 100}


def test_append_is_idempotent_after_reopening(spark, rows, tmp_path):
    StoredTable(spark, str(tmp_path), "key % 2").append(rows((1, 1)), position=5)
    table = StoredTable(spark, str(tmp_path), "key % 7")
    for position in (None, 4, 5, 6):
        table.append(rows((3, position)), position)
    assert table.position == 6
    assert_rows(table.read([1]), [(1, 1), (3, 6)])
    assert_rows(table.read([0]), [])
    assert_rows(table.read_last_increment(), [(3, 6)])
    assert_rows(table.read_version(0), [(1, 1)])


def test_failed_upsert_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key % 2")
    table.append(rows((1, 1), (2, 1)))
    failing_df = rows((1, 2), (2, 0)).selectExpr("key", "10 DIV version AS version")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        make_keyed_table(table).upsert(failing_df, position=1)
    reopened = StoredTable(spark, str(tmp_path))
    assert reopened.position is None
    assert_rows(reopened.read(), [(1, 1), (2, 1)])


def test_upsert_does_not_rewrite_unaffected_partitions(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key % 2")
    table.append(rows((1, 5), (2, 5), (3, None)))
    even_key_files = table.read([0]).inputFiles()
    make_keyed_table(table).upsert(rows((1, 4), (3, 1), (5, 1), (5, 2)), position=1)
    assert table.read([0]).inputFiles() == even_key_files
    assert_rows(make_keyed_table(table).read(), [(1, 5), (2, 5), (3, 1), (5, 2)])


def test_repeated_appends_trigger_compaction(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_WRITES", 2)
    table = StoredTable(spark, str(tmp_path))
    for position in range(4):
        table.append(rows((position, 1)), position)
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.read(), [(key, 1) for key in range(4)])
    assert_rows(table.read_last_increment(), [(3, 1)])


def test_compaction_skips_large_files_and_expires_replaced_ones(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_WRITES", 3)
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(10_000).selectExpr("id AS key", "0L AS version"))
    (large_file,) = table.read().inputFiles()
    for version in (1, 2, 3):
        make_keyed_table(table).upsert(rows((7, version)), position=version)
    assert large_file in table.read().inputFiles() and table.read().count() == 10_002
    assert_rows(make_keyed_table(table).read().where("version > 0"), [(7, 3)])
    assert_rows(spark.read.parquet(*table.expired_folders()), [(7, 1), (7, 2)])
    assert table.expired_folders(n_versions=3) == []


def test_interim_scope_cleans_up_only_its_own_results(spark):
    outer_df = materialize(spark.range(3))
    with interim_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert exists(spark, scoped_df.inputFiles()[0])
    assert not exists(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_work_folder(SimpleNamespace(conf={}, sparkContext=context), None, "job")
