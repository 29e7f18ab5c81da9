"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.files import COMPACT_PARQUET_OPTIONS, TemporaryFolder, join_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="loanloom-")


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def resolve_work_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return a job's output folder: ``<work_dir>/<name>``, or a new shared folder by default.

    This lets jobs share a ``work_dir``, including its caps and model, without path collisions.
    """
    if work_dir:
        return join_path(work_dir, name)
    return join_path(_get_shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike caching, this truncates the lineage and survives executor loss. The files are kept until
    the enclosing :func:`interim_scope` exits or, without one, until the application exits.
    ``compact`` enables zstd and Parquet v2 encodings, which suit large tables of IDs and codes.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    df.write.mode("append").options(
        **(COMPACT_PARQUET_OPTIONS if compact else {})
    ).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def interim_scope() -> Iterator[None]:
    """Delete this scope's :func:`materialize` output on exit, so streams do not leak temp files."""
    token = _scoped_temp_folders.set([])
    try:
        yield
    finally:
        temp_folders = _scoped_temp_folders.get()
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
