"""Versioned releases that provide snapshot isolation for concurrent refreshes and readers.

Each run writes to its own staging directory and never modifies another run's files. On completion
it atomically publishes its four cleaned tables as a release, versioned by scheduled time. Readers
resolve the latest release and can keep reading it indefinitely.
"""

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import ROW_ID, content_checksum
from loanloom.functions.sql import literal
from loanloom.operators.frames import union_reports
from loanloom.plans.refresh import TRANSFORMED_ZONE, DeclaredTypes, extract, transform
from loanloom.sources.files import DocumentLog, join_path
from loanloom.sources.tables import read_tables


@dataclass(frozen=True)
class Release:
    """A snapshot of one run's four cleaned tables. ``scheduled_at`` is in Unix epoch seconds."""

    scheduled_at: int
    zone: str

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        staged_tables = read_tables(spark, self.zone)
        return {table: df.drop(ROW_ID) for table, df in staged_tables.items()}


def _open_release_log(spark: SparkSession, releases_dir: str) -> DocumentLog:
    return DocumentLog(spark, join_path(releases_dir, "published"))


def publish_refresh(
    spark: SparkSession,
    source_dir: str,
    releases_dir: str,
    scheduled_at: datetime,
    types: DeclaredTypes | None = None,
) -> Release:
    """Extract and transform the source CSV files, then publish the result as a release.

    A slow run never supersedes a release with a later scheduled time. If two runs share a
    scheduled time, the first to publish wins and both return its release.
    """
    version = int(scheduled_at.timestamp())
    staging_dir = join_path(releases_dir, "runs", f"{version}-{uuid.uuid4().hex}")
    extract(spark, source_dir, staging_dir, types)
    transform(spark, staging_dir)
    release = Release(version, join_path(staging_dir, TRANSFORMED_ZONE))
    release_log = _open_release_log(spark, releases_dir)
    try:
        release_log.put(version, asdict(release))
    except FileExistsError:
        return Release(**release_log.get(version))
    return release


def get_current_release(spark: SparkSession, releases_dir: str) -> Release:
    """Return the published release with the latest scheduled time."""
    document = _open_release_log(spark, releases_dir).latest()
    if document is None:
        raise FileNotFoundError(f"Nothing has been published in {releases_dir}")
    return Release(**document)


def describe_release(
    spark: SparkSession, releases_dir: str, release: Release
) -> DataFrame:
    """Report each table's row count and content checksum, and whether the release is current."""
    is_current = release == get_current_release(spark, releases_dir)
    return union_reports(
        release.tables(spark),
        lambda _, df: df.selectExpr(
            f"timestamp_seconds({release.scheduled_at}) AS scheduled_at",
            f"{literal(is_current)} AS is_current",
            "count(*) AS n_rows",
            f"{content_checksum(df)} AS checksum",
        ),
    )
