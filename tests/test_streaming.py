"""Streaming tests with out-of-order and duplicate events, restarts, and crashes between commits."""

import shutil
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanloom import recipe
from loanloom.plans.cleaning import fit_quantile_caps
from loanloom.plans.cleaning_sql import FIT_QUANTILE_CAPS
from loanloom.plans.incremental import application_incremental_load
from loanloom.sources.files import DocumentLog
from loanloom.sources.stored_table import StoredTable
from loanloom.streaming import applications, credit_changes, monitors, statuses
from loanloom.streaming import final_tables_sql as expected
from loanloom.streaming.feeds import Pace
from tests.datasets import FEEDS
from tests.helpers import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    write_feed_batch,
    run_sql,
    write_tables,
)


@pytest.fixture
def run_roughly(spark, rough_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a job three batches. It injects a crash right after the first
    commit of the second batch, then redelivers the first batch along with the third."""
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    for name in (*recipe.SOURCE_TABLES, recipe.RULES_TABLE):
        shutil.copytree(f"{rough_dir}/{name}.parquet", data_dir / f"{name}.parquet")

    def deliver_batch(part_index, batch_name):
        for feed in (*FEEDS, recipe.CSV_RECORDS):
            feed_dir = data_dir / f"{feed}.parquet"
            feed_dir.mkdir(exist_ok=True)
            source_path = Path(rough_dir, feed_dir.name, f"part-{part_index}.parquet")
            shutil.copy(source_path, feed_dir / f"{batch_name}.parquet")

    def crash_after_commit(log, number, document, original_put=DocumentLog.put):
        original_put(log, number, document)
        raise OSError("made-up crash")

    def run(job):
        deliver_batch(0, "first")
        job(spark, str(data_dir), work_dir)
        deliver_batch(1, "second")
        with monkeypatch.context() as patch:
            patch.setattr(DocumentLog, "put", crash_after_commit)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(spark, str(data_dir), work_dir)
        deliver_batch(2, "third")
        deliver_batch(0, "first-again")
        job(spark, str(data_dir), work_dir)
        return job(spark, str(data_dir), work_dir)

    return run


STREAMS = [
    (applications.stream_clean_applications, expected.STREAM_CLEAN_APPLICATIONS),
    (applications.stream_bureau_lookup, expected.STREAM_BUREAU_LOOKUP),
    (monitors.stream_quality_windows, expected.STREAM_QUALITY_WINDOWS),
    (statuses.stream_csv_ingest, expected.STREAM_CSV_INGEST),
    (statuses.stream_balance_upsert, expected.STREAM_BALANCE_UPSERT),
    (credit_changes.stream_overdue_alerts, expected.STREAM_OVERDUE_ALERTS),
    (
        credit_changes.stream_changes_after_application,
        expected.STREAM_CHANGES_AFTER_APPLICATION,
    ),
]


@pytest.mark.parametrize(
    "job, query", STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_stream_output_matches_batch_query(run_roughly, rough_dir, job, query):
    assert_matches_sql(run_roughly(job), rough_dir, query)


def test_scores_are_independent_of_batching_and_redelivery(
    spark, run_roughly, rough_dir
):
    single_run_rows = applications.stream_default_scores(spark, rough_dir).collect()
    assert_rows(run_roughly(applications.stream_default_scores), single_run_rows)


def test_cap_monitor_counts_each_event_once(run_roughly, rough_dir):
    cap_rows = run_sql(rough_dir, FIT_QUANTILE_CAPS).to_pylist()
    caps = {row["column_name"]: row["cap"] for row in cap_rows}
    daily_values = defaultdict(list)
    for event in run_sql(
        rough_dir, "SELECT DISTINCT * FROM application_feed"
    ).to_pylist():
        for name, value in ((name, event[name]) for name in caps):
            if event["submitted_at"] and value is not None and value == value:
                daily_values[event["submitted_at"].date(), name].append(value)
    report = run_roughly(monitors.stream_cap_monitor).collect()
    assert sorted(row[:2] for row in report) == sorted(daily_values)
    for row in report:
        values = sorted(daily_values[row[:2]])
        assert row.cap == pytest.approx(caps[row.column_name])
        assert (row.n_values, row.n_above_cap) == (
            len(values),
            sum(v > row.cap for v in values),
        )
        assert_near_rank(row.approx_p99, values, 0.99, 0.005)


def test_cap_monitor_is_accurate_on_high_volume_day_without_caps(
    spark, tiny_dir, tmp_path
):
    noon = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)
    events = [
        {
            "event_id": i,
            "received_at": noon,
            "submitted_at": noon,
            "amt_credit": float(i),
        }
        for i in range(100_000)
    ]
    write_tables(tmp_path, tiny_dir, application_train=[])
    write_feed_batch(tmp_path, tiny_dir, "even", application_feed=events[::2])
    write_feed_batch(tmp_path, tiny_dir, "odd", application_feed=events[1::2])
    (row,) = monitors.stream_cap_monitor(
        spark, str(tmp_path), pace=Pace(max_files=1)
    ).collect()
    assert (row.cap, row.n_values, row.n_above_cap) == (None, 100_000, 0)
    assert_near_rank(row.approx_p99, range(100_000), 0.99, 0.005)


def test_late_change_retracts_one_alert_and_raises_another(spark, tiny_dir, tmp_path):
    def process_change(change_id, hour, days_overdue):
        timestamp = datetime(2025, 9, 1, hour, tzinfo=timezone.utc)
        change = {
            "change_id": change_id,
            "changed_at": timestamp,
            "days_overdue": days_overdue,
        }
        change |= {"received_at": timestamp, "change_type": "U", "sk_id_bureau": 1}
        write_feed_batch(
            tmp_path, tiny_dir, f"change-{change_id}", bureau_changes=[change]
        )
        alerts_df = credit_changes.stream_overdue_alerts(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return alerts_df.select("change_id", "previous_change_id")

    assert_rows(process_change(1, hour=9, days_overdue=30), [(1, None)])
    assert_rows(process_change(2, hour=5, days_overdue=10), [(2, None)])
    assert_rows(process_change(3, hour=7, days_overdue=0), [(2, None), (1, 3)])


def test_post_submission_window_includes_start_and_excludes_end(
    spark, tiny_dir, tmp_path
):
    start = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    epsilon = timedelta(microseconds=1)
    end = start + timedelta(hours=24)
    base_change = {"change_type": "U", "sk_id_curr": 1}
    changes = [
        base_change | {"change_id": i, "changed_at": timestamp, "days_overdue": i - 1}
        for i, timestamp in enumerate([start - epsilon, start, end - epsilon, end])
    ]
    application = {"event_id": 1, "submitted_at": start, "sk_id_curr": 1}
    work_dir = str(tmp_path / "work")
    write_feed_batch(
        tmp_path,
        tiny_dir,
        "first",
        application_feed=[application],
        bureau_changes=changes[:2],
    )
    credit_changes.stream_changes_after_application(spark, str(tmp_path), work_dir)
    write_feed_batch(tmp_path, tiny_dir, "second", bureau_changes=changes[2:])
    result_df = credit_changes.stream_changes_after_application(
        spark, str(tmp_path), work_dir
    )
    assert_rows(result_df, [(1, 1, start, 2, 1, start)])


def test_each_csv_file_is_ingested_once_using_its_own_header(spark, tiny_dir, tmp_path):
    def ingest_file(batch_name, file_id, *lines):
        metadata = {"file_id": file_id, "table_name": recipe.BALANCE}
        numbered_lines = enumerate(lines, start=10 * file_id)
        records = [
            metadata | {"record_id": i, "record_text": text}
            for i, text in numbered_lines
        ]
        write_feed_batch(tmp_path, tiny_dir, batch_name, csv_records=records)
        return statuses.stream_csv_ingest(spark, str(tmp_path), str(tmp_path / "work"))

    # The malformed record is synthetic.
    reordered_csv = ("STATUS,MONTHS_BALANCE", "1,-3.0", '"0,1')
    ingest_file("a", 2, *reordered_csv)
    ingest_file("b", 1, "sk_id_bureau,months_balance,status", "7,0.5,c")
    assert_rows(
        ingest_file("a-again", 2, *reordered_csv),
        [(21, 2, None, -3, "1"), (11, 1, 7, None, "X")],
    )
    quarantine_df = StoredTable(
        spark, str(tmp_path / "work/csv-stream/quarantine")
    ).read()
    assert_rows(quarantine_df.select("record_id", "reason"), [(22, "bad_quoting")])


def test_csv_files_can_span_micro_batches(spark, rough_dir):
    result_df = statuses.stream_csv_ingest(spark, rough_dir, pace=Pace(max_files=1))
    assert_matches_sql(result_df, rough_dir, expected.STREAM_CSV_INGEST)


@pytest.mark.parametrize(
    "job, column, n_rows",
    [
        (applications.stream_clean_applications, "amt_credit", 2),
        (monitors.stream_cap_monitor, "cap", 1),
        (application_incremental_load, "amt_credit", 2),
    ],
)
def test_restarted_job_keeps_original_caps_after_refit(
    spark, tiny_dir, tmp_path, job, column, n_rows
):
    noon = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)
    work_dir = str(tmp_path / "work")
    for cap in (10, 20):
        train_rows = [{"row_id": 1, "amt_credit": cap}]
        write_tables(
            tmp_path, tiny_dir, application_train=train_rows, application_test=[]
        )
        fit_quantile_caps(spark, str(tmp_path), work_dir)
        event = {
            "event_id": cap,
            "sk_id_curr": cap,
            "received_at": noon,
            "submitted_at": noon,
        }
        write_feed_batch(
            tmp_path,
            tiny_dir,
            f"with-{cap}",
            application_feed=[event | {"amt_credit": 99}],
        )
        result_df = job(spark, str(tmp_path), work_dir)
    assert_rows(result_df.select(column), [(10.0,)] * n_rows)


def test_jobs_can_share_work_dir(spark, tiny_dir, tmp_path):
    application_incremental_load(spark, tiny_dir, str(tmp_path))
    for job, query in STREAMS[:2]:
        assert_matches_sql(job(spark, tiny_dir, str(tmp_path)), tiny_dir, query)


def test_running_stream_processes_new_files_until_stopped(spark, rough_dir, tmp_path):
    feed_dir = tmp_path / "balance_updates.parquet"
    feed_dir.mkdir()
    job = statuses.stream_balance_upsert
    trigger = Pace(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(tmp_path), pace=trigger)
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for part_file in Path(rough_dir, feed_dir.name).iterdir():
                (feed_dir / part_file.name).hardlink_to(part_file)
                query.processAllAvailable()
            # The previous call can return based on a listing taken before the last file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), rough_dir, expected.STREAM_BALANCE_UPSERT)


def test_stream_can_start_with_empty_source(spark, tiny_dir, tmp_path):
    feed_dir = tmp_path / "balance_updates.parquet"
    work_dir = str(tmp_path / "work")
    feed_dir.mkdir()
    assert (
        statuses.stream_balance_upsert(spark, str(tmp_path), work_dir).collect() == []
    )
    shutil.copy(f"{tiny_dir}/balance_updates.parquet", feed_dir)
    result_df = statuses.stream_balance_upsert(spark, str(tmp_path), work_dir)
    assert_matches_sql(result_df, tiny_dir, expected.STREAM_BALANCE_UPSERT)
