import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loanloom import recipe
from loanloom.plans import incremental, incremental_sql
from loanloom.sources.stored_table import StoredTable
from tests.datasets import FEEDS
from tests.helpers import assert_matches_sql, assert_rows, write_tables


def hour(offset):
    return datetime(2025, 9, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


parametrize_loads = pytest.mark.parametrize(
    "job, query",
    [
        (
            incremental.application_incremental_load,
            incremental_sql.APPLICATION_INCREMENTAL_LOAD,
        ),
        (incremental.bureau_upsert, incremental_sql.BUREAU_UPSERT),
        (incremental.balance_month_merge, incremental_sql.BALANCE_MONTH_MERGE),
    ],
    ids=["applications", "credits", "statuses"],
)


@parametrize_loads
def test_subsequent_runs_ingest_only_new_records(
    spark, rough_dir, tmp_path, job, query
):
    work_dir = tmp_path / "work"
    for name in (*recipe.SOURCE_TABLES, *FEEDS):
        table = pq.read_table(f"{rough_dir}/{name}.parquet")
        if name in FEEDS:
            table = table.filter(
                [ts < hour(100) for ts in table["received_at"].to_pylist()]
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_matches_sql(job(spark, str(tmp_path), str(work_dir)), str(tmp_path), query)
    job(spark, rough_dir, str(work_dir))
    files = set(work_dir.rglob("*"))
    assert_matches_sql(job(spark, rough_dir, str(work_dir)), rough_dir, query)
    assert set(work_dir.rglob("*")) == files


@parametrize_loads
def test_handles_late_messages_with_older_or_tied_timestamps(
    spark, tiny_dir, tmp_path, job, query
):
    def run_with_batch(file_name, select_rows):
        for feed in FEEDS:
            table = pq.read_table(f"{tiny_dir}/{feed}.parquet")
            received_day = pc.floor_temporal(table["received_at"], unit="day")
            table = table.set_column(1, "received_at", received_day).sort_by(
                "received_at"
            )
            (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                select_rows(table, len(table)), tmp_path / f"{feed}.parquet" / file_name
            )
        return job(spark, str(tmp_path), str(tmp_path / "work"))

    for table in recipe.SOURCE_TABLES:
        shutil.copy(f"{tiny_dir}/{table}.parquet", tmp_path)
    run_with_batch("newer 100%.parquet", lambda table, n: table[n // 2 :])
    run_with_batch("older.parquet", lambda table, n: table[n // 4 : n // 2])
    result = run_with_batch("older.parquet", lambda table, n: table[: n // 2])
    assert_matches_sql(result, str(tmp_path), query)


@pytest.fixture
def changed_credits(tiny_dir, tmp_path):
    columns = ("change_id", "changed_at", "change_type", "sk_id_bureau", "days_overdue")
    in_arrival_order = [
        (1, hour(5), "D", 1, None),
        (2, hour(5), "U", 2, 20),
        (3, hour(1), "U", 1, 10),
        (4, hour(5), "U", 2, 0),
        (5, hour(2), "U", 3, 30),
        (6, hour(3), "U", 3, 30),
        (7, hour(9), "d", 3, None),
        (8, None, "D", 3, None),
    ]
    changes = [
        dict(zip(columns, row), received_at=hour(10 + row[0]))
        for row in in_arrival_order
    ]
    bureau = [{"row_id": i, "sk_id_bureau": i, "days_overdue": 0} for i in (1, 2)]
    return write_tables(
        tmp_path / "data", tiny_dir, bureau=bureau, bureau_changes=changes * 2
    )


def test_stale_update_does_not_restore_deleted_credit(spark, changed_credits, tmp_path):
    merged = incremental.bureau_upsert(
        spark, changed_credits, str(tmp_path), n_increments=4
    )
    assert_rows(
        merged.select("sk_id_bureau", "days_overdue", "change_id"),
        [(2, 0, 4), (3, 30, 6)],
    )
    quarantine = StoredTable(
        spark, str(Path(tmp_path, "credits", incremental.QUARANTINE))
    )
    assert_rows(quarantine.read().select("change_id"), [(7,), (8,)])


def test_version_history_follows_event_time_and_is_idempotent(
    spark, changed_credits, tmp_path
):
    for _ in range(2):
        versions = incremental.bureau_version_history(
            spark, changed_credits, str(tmp_path)
        )
    assert_rows(
        versions.drop("credit_active", "amt_debt"),
        [
            (1, 1, 0, None, hour(1), False),
            (1, 2, 10, hour(1), hour(5), False),
            (2, 1, 0, None, hour(5), False),
            (2, 2, 20, hour(5), hour(5), False),
            (2, 3, 0, hour(5), None, True),
            (3, 1, 30, hour(2), None, True),
        ],
    )


def test_refresh_diff_excludes_credits_with_no_net_change(spark, changed_credits):
    diff = incremental.bureau_refresh_diff(spark, changed_credits)
    assert_rows(diff, [(1, "removed", None, None), (3, "added", None, None)])
