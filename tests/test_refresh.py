import logging
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from loanloom.functions.columns import content_checksum
from loanloom.plans import releases
from loanloom.recipe import BALANCE, BUREAU, CATEGORY_RULES, SOURCE_TABLES, TEST, TRAIN
from loanloom.session import run_concurrently
from tests.datasets import WORKED_EXAMPLE, write_worked_example

ROW_COUNTS = [(TRAIN, 5, 4, 4), (TEST, 5, 3, 3), (BUREAU, 3, 3, 3), (BALANCE, 6, 6, 6)]


@pytest.fixture
def staging(tmp_path):
    return str(tmp_path / "staging")


def snapshot_tables(warehouse):
    return {
        table: sorted(map(repr, warehouse.read(table).collect()))
        for table in SOURCE_TABLES
    }


def test_checksum_is_sensitive_to_duplicate_rows_and_null_positions(spark):
    def compute_checksum(*rows):
        df = spark.createDataFrame(list(rows), "a LONG, b LONG")
        return df.selectExpr(content_checksum(df)).first()[0]

    tables = [(), ((1, 2),) * 2, ((3, 4),) * 2, ((1, None),), ((None, 1),)]
    assert len({compute_checksum(*rows) for rows in tables}) == len(tables)


def test_releases_are_isolated_across_concurrent_runs_and_readers(
    spark, source_dir, tmp_path
):
    newer_source = Path(write_worked_example(tmp_path / "newer"))
    for table, text in WORKED_EXAMPLE.items():
        (newer_source / f"{table}.csv").write_text("\n".join(text.splitlines()[:2]))
    releases_dir = str(tmp_path / "releases")
    base_time = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)

    def publish(source, offset_minutes):
        scheduled_at = base_time + timedelta(minutes=offset_minutes)
        return releases.publish_refresh(spark, str(source), releases_dir, scheduled_at)

    def count_rows(tables):
        return [df.count() for df in tables.values()]

    with pytest.raises(FileNotFoundError):
        releases.get_current_release(spark, releases_dir)
    publish(source_dir, 0)
    reader_snapshot = releases.get_current_release(spark, releases_dir).tables(spark)
    older, newer = run_concurrently(
        spark, lambda: publish(source_dir, 20), lambda: publish(newer_source, 30)
    )
    publish(source_dir, 10)
    assert (
        publish(source_dir, 30)
        == newer
        == releases.get_current_release(spark, releases_dir)
    )
    assert count_rows(newer.tables(spark)) == [1, 1, 1, 1]
    assert (
        count_rows(reader_snapshot) == count_rows(older.tables(spark)) == [4, 3, 3, 6]
    )
