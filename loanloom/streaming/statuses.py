"""Streaming ingestion of monthly credit statuses from CSV files and the corrections feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.operators.dedup import keep_first
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.plans.cleaning import coerce_status
from loanloom.plans.incremental import (
    QUARANTINE,
    TARGET,
    merge_status_updates,
    open_status_table,
)
from loanloom.recipe import BALANCE, CREDIT, MONTH
from loanloom.session import run_concurrently
from loanloom.sources.csv_records import (
    FILE_KEY_COLUMNS,
    extract_file_headers,
    parse_records,
    get_rejected_records,
    apply_schema,
)
from loanloom.sources.files import join_path
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.stored_table import StoredTable, partition_by_hash
from loanloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    append_new_messages,
    read_feed,
    run_stream,
)

_STATUS_TYPES = {CREDIT: "bigint", MONTH: "bigint", "status": "string"}


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append cleaned records from newly delivered status files and quarantine malformed records.

    A file may arrive in parts, out of order and more than once. Its header is stored for parsing
    later parts. If the header arrives late, earlier parts are reprocessed and their output replaced.
    """
    folder = resolve_work_folder(spark, work_dir, "csv-stream")
    raw_table, header_table, status_table, quarantine = (
        StoredTable(
            spark, join_path(folder, name), partition_by_hash(spark, ["file_id"])
        )
        for name in ("records", "first-records", TARGET, QUARANTINE)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_messages(raw_table, batch_df, "record_id", batch_id)
        records = raw_table.read_last_increment()
        batch_first_records = keep_first(records, FILE_KEY_COLUMNS, "record_id")
        header_table.append(
            with_columns(batch_first_records, batch=f"{batch_id}L"), batch_id
        )
        batch_files = LookupTable(
            batch_first_records.select(FILE_KEY_COLUMNS), FILE_KEY_COLUMNS
        )
        header_candidates = batch_files.attach(
            header_table.read(), "record_id", "left_semi"
        )
        is_late = f"count(*) > 1 AND min_by(batch, record_id) = {batch_id}"
        late_header_files = LookupTable(
            aggregate(header_candidates, ["file_id"], is_late=is_late).where("is_late"),
            ["file_id"],
        )
        affected_partitions = raw_table.partitions_of(late_header_files.table)
        if affected_partitions:
            records_to_reprocess = late_header_files.attach(
                raw_table.read(affected_partitions), "record_id", "left_semi"
            )
            records = records.union(records_to_reprocess).distinct()
        parsed = parse_records(
            records,
            extract_file_headers(records.union(header_candidates.drop("batch"))),
        )

        def write_batch(target: StoredTable, df: DataFrame) -> None:
            if affected_partitions:
                unchanged_df = late_header_files.attach(
                    target.read(affected_partitions), "record_id", "left_anti"
                )
                target.replace(
                    affected_partitions, df.unionByName(unchanged_df), batch_id
                )
            else:
                target.append(df, batch_id)

        statuses = coerce_status(apply_schema(parsed, _STATUS_TYPES)).drop(
            "n_bad_numbers"
        )
        run_concurrently(
            spark,
            lambda: write_batch(status_table, statuses),
            lambda: write_batch(quarantine, get_rejected_records(parsed)),
        )

    csv_feed = read_feed(spark, data_dir, recipe.CSV_RECORDS, pace)
    run_stream(csv_feed.where(f"table_name = '{BALANCE}'"), process_batch, folder, pace)
    return status_table.read()


def stream_balance_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest reported status per credit and month, with no cutoff for late updates."""
    folder = resolve_work_folder(spark, work_dir, "status-stream")
    status_table = open_status_table(spark, folder)
    quarantine = StoredTable(spark, join_path(folder, QUARANTINE))
    updates = read_feed(spark, data_dir, recipe.BALANCE_UPDATES, pace)
    run_stream(
        updates, partial(merge_status_updates, status_table, quarantine), folder, pace
    )
    return status_table.read()
