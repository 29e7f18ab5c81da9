"""Streaming feed readers and the micro-batch pattern shared by all streaming jobs.

A feed is a Parquet file or a folder that continuously receives new files. Late messages must never
be dropped, so a watermark could not evict any state and Spark's state store would grow without
bound. Jobs keep their state in partitioned stored tables instead, and each micro-batch reads only
the partitions it affects.

Spark replays the last micro-batch after an interruption, and stored tables skip batches they have
already committed. A job restarted with the same ``work_dir`` therefore resumes without losing or
duplicating rows. Its checkpoint and tables must stay in sync: to start from scratch, use a new
``work_dir``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.operators.frames import empty_table, nan_to_null
from loanloom.operators.merge import insert_if_absent
from loanloom.sources.csv_records import RECORD_SCHEMA
from loanloom.sources.files import join_path, require_paths
from loanloom.sources.scratch import interim_scope
from loanloom.sources.stored_table import StoredTable, partition_by_day
from loanloom.sources.tables import table_path

FEED_SCHEMAS = {
    recipe.APPLICATION_FEED: """
        event_id BIGINT, received_at TIMESTAMP, submitted_at TIMESTAMP, sk_id_curr BIGINT,
        name_contract_type STRING, code_gender STRING, name_income_type STRING,
        name_education_type STRING, branch_code STRING, days_birth BIGINT, days_employed BIGINT,
        amt_income_total DOUBLE, amt_credit DOUBLE, amt_annuity DOUBLE,
        ext_score_1 DOUBLE, ext_score_2 DOUBLE, ext_score_3 DOUBLE""",
    recipe.BUREAU_CHANGES: """
        change_id BIGINT, received_at TIMESTAMP, changed_at TIMESTAMP, change_type STRING,
        sk_id_bureau BIGINT, sk_id_curr BIGINT,
        credit_active STRING, credit_currency STRING, credit_type STRING,
        days_opened BIGINT, days_due BIGINT, days_closed BIGINT, days_overdue BIGINT,
        cnt_prolonged BIGINT,
        amt_granted DOUBLE, amt_debt DOUBLE, amt_overdue DOUBLE, amt_limit DOUBLE""",
    recipe.BALANCE_UPDATES: """
        update_id BIGINT, received_at TIMESTAMP, reported_at TIMESTAMP,
        sk_id_bureau BIGINT, months_balance BIGINT, status STRING""",
    recipe.CSV_RECORDS: RECORD_SCHEMA,
}

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, the query processes all available data and stops.

    ``every``, such as ``"10 minutes"``, sets a processing-time trigger that keeps it running.
    ``max_files`` limits the number of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def read_feed(spark: SparkSession, data_dir: str, feed: str, pace: Pace) -> DataFrame:
    """Read a feed as a stream with its declared schema, converting NaN to null."""
    require_paths(spark, [table_path(data_dir, feed)], "feed")
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    # A single-alternative glob allows the path to be either a file or a folder.
    return nan_to_null(reader.parquet(join_path(data_dir, "{" + feed + ".parquet}")))


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``folder``.

    If no data has arrived, it is called once with an empty batch so that its tables are created.
    """
    process_batch = interim_scope()(process_batch)
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", join_path(folder, "checkpoint"))
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any("addBatch" in progress.durationMs for progress in query.recentProgress):
        schema = stream.schema.toNullable().toDDL()
        process_batch(empty_table(stream.sparkSession, schema), _BEFORE_FIRST_BATCH)


def open_message_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a message table partitioned by arrival day, so duplicates map to the same partition."""
    return StoredTable(spark, path, partition_by_day("received_at"))


def append_new_messages(
    table: StoredTable, messages: DataFrame, id_col: str, batch_id: int
) -> None:
    """Append messages not already in the table, assuming duplicates are identical in all columns."""
    insert_if_absent(table, messages.distinct(), id_col, batch_id)
