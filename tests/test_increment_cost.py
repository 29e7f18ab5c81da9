"""A small increment to a large table shuffles and writes few rows."""

from contextlib import suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.plans.incremental import bureau_upsert
from loanloom.streaming.applications import stream_bureau_lookup
from loanloom.streaming.credit_changes import stream_overdue_alerts
from loanloom.streaming.statuses import stream_balance_upsert
from tests.helpers import write_feed_batch, settings, write_tables

N_STORED = 20_000
START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def make_message(message_id, key):
    """Build a row for any feed or the bureau table, timestamped ``key`` minutes after START."""
    timestamp_columns = ("received_at", "submitted_at", "changed_at", "reported_at")
    return {
        **dict.fromkeys(("row_id", "event_id", "change_id", "update_id"), message_id),
        **dict.fromkeys(("sk_id_curr", "sk_id_bureau"), key),
        **dict.fromkeys(timestamp_columns, START + timedelta(minutes=key)),
        **{"change_type": "U", "days_overdue": 5, "months_balance": 0},
    }


def shuffle_file_sizes(spark):
    sizes = {}
    for file in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"):
        # Spark removes old shuffle files in the background.
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize(
    "job, feed",
    [
        (bureau_upsert, "bureau_changes"),
        (stream_overdue_alerts, "bureau_changes"),
        (stream_balance_upsert, "balance_updates"),
        (stream_bureau_lookup, "application_feed"),
    ],
)
def test_small_increment_has_bounded_shuffle_and_writes(
    spark, tiny_dir, tmp_path, job, feed
):
    initial_rows = [make_message(i, i) for i in range(N_STORED)]
    work_dir = str(tmp_path / "work")
    write_tables(
        tmp_path,
        tiny_dir,
        bureau=initial_rows,
        application_train=[],
        application_test=[],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        write_feed_batch(tmp_path, tiny_dir, "large", **{feed: initial_rows})
        job(spark, str(tmp_path), work_dir)
        increment = [make_message(N_STORED + i, 1000 * i) for i in range(20)]
        write_feed_batch(tmp_path, tiny_dir, "small", **{feed: increment})
        before = {*Path(work_dir).rglob("part-*.parquet"), *shuffle_file_sizes(spark)}
        job(spark, str(tmp_path), work_dir)
    assert (
        sum(n for file, n in shuffle_file_sizes(spark).items() if file not in before)
        < N_STORED
    )
    new_files = set(Path(work_dir).rglob("part-*.parquet")) - before
    n_written = sum(pq.read_metadata(file).num_rows for file in new_files)
    assert len(increment) <= n_written <= 5 * len(increment)
