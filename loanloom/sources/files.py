"""Helpers for paths and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Writer options. Parquet v2 uses delta encoding for IDs and other increasing numbers.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, join_path(folder, pattern))
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder, in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_paths(spark: SparkSession, paths: list[str], description: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing {description}: {', '.join(missing_paths)}")


class TemporaryFolder:
    """A uniquely named folder, created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"interim-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class DocumentLog:
    """An append-only log of numbered JSON documents; the highest sequence number is current.

    Each document is written to a hidden temporary file and then renamed, making the write atomic.
    That rename is the commit point for stored tables, run journals and published refreshes.
    If two writers race for the same number, the conflict is detected only on file systems where
    rename never overwrites, such as HDFS; elsewhere the last write wins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._file_system, self._folder = _get_fs_and_path(spark, path)

    def _entry(self, sequence_number: int):
        return self._folder.suffix(f"/{sequence_number:020d}.json")

    def last_number(self) -> int | None:
        """Return the highest sequence number, or None if the log is empty."""
        entries = self._file_system.globStatus(self._folder.suffix("/[0-9]*.json"))
        # Hadoop sorts glob matches by name.
        return (
            int(entries[-1].getPath().getName().removesuffix(".json"))
            if entries
            else None
        )

    def get(self, sequence_number: int) -> Any:
        """Read the document with the given sequence number."""
        stream = self._file_system.open(self._entry(sequence_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest(self) -> Any:
        """Return the latest document, or None if the log is empty."""
        sequence_number = self.last_number()
        return None if sequence_number is None else self.get(sequence_number)

    def put(self, sequence_number: int, document: Any) -> None:
        """Commit a document, raising ``FileExistsError`` if its sequence number already exists."""
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        entry_path = self._entry(sequence_number)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(document).encode()))
        finally:
            stream.close()
        if self._file_system.exists(entry_path) or not self._file_system.rename(
            temp_path, entry_path
        ):
            raise FileExistsError(
                f"Another writer has committed {entry_path.toString()}"
            )

    def append(self, document: Any) -> None:
        """Commit a document with the next sequence number."""
        last_number = self.last_number()
        self.put(0 if last_number is None else last_number + 1, document)
