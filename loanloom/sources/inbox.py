"""Incremental ingestion of feed files that have not been loaded yet."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.frames import nan_to_null
from loanloom.sources.files import DocumentLog, join_path
from loanloom.sources.scratch import materialize
from loanloom.sources.stored_table import StoredTable

_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file's path, size and modification time, used to detect new or changed files."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select("_metadata.*")
        .select(_FILE_METADATA_COLUMNS)
    )


def read_new_increments(
    spark: SparkSession, feed_path: str, progress_dir: str, n_increments: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield sequentially numbered increments of new or changed files, in equal received_at ranges.

    Progress is tracked by file rather than by timestamp, so messages can arrive arbitrarily late.
    Files are marked as loaded only when the caller advances past the last increment. After an
    interruption they are replayed under new numbers, so the downstream merge must be idempotent.
    """
    loaded_files = StoredTable(spark, join_path(progress_dir, "files"))
    increment_log = DocumentLog(spark, join_path(progress_dir, "increments"))
    files = list_files(spark, feed_path)
    new_files = materialize(
        files.join(loaded_files.read(), _FILE_METADATA_COLUMNS, "left_anti")
        if loaded_files.exists
        else files
    )
    paths = [unquote(row.file_path) for row in new_files.collect()]
    if not paths:
        return
    messages = nan_to_null(spark.read.parquet(*paths))
    for start, end in _split_arrival_range(messages, n_increments):
        increment_log.append({"received_after": start, "received_until": end})
        range_filter = f"received_at > timestamp_micros({start}) AND received_at <= timestamp_micros({end})"
        yield increment_log.last_number(), messages.where(range_filter)
    loaded_files.append(new_files, (loaded_files.position or 0) + 1)


def _split_arrival_range(messages: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    bounds = messages.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    )
    min_micros, max_micros = bounds.first()
    if min_micros is None:
        return []
    upper_bounds = sorted(
        {
            min_micros + (max_micros - min_micros) * i // n_ranges
            for i in range(1, n_ranges + 1)
        }
    )
    return list(zip([min_micros - 1, *upper_bounds], upper_bounds))
