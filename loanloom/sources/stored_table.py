"""A partitioned Parquet table with atomic, idempotent incremental writes.

Each increment writes new files alongside the existing ones, then commits a manifest listing the
files in each partition. Readers use the latest manifest, so partial writes are never visible.
Partitions unaffected by an increment are neither read nor written. Earlier versions stay readable
until the table's owner deletes the ``expired_folders``. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.sql import literal, identifier_list, quoted
from loanloom.functions.times import MICROS_PER_DAY, period_number
from loanloom.operators.frames import aggregate, empty_table, with_columns
from loanloom.sources.files import DocumentLog, join_path, list_names, get_size_bytes

# (rows, keys) -> one row per key
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]
# partition -> IDs of the writes that contain its rows, oldest first
WritesByPartition = dict[str, list[str]]

# Compact a partition once it reaches this many writes, to limit the number of small files.
MAX_WRITES = 64

_PARTITION_COLUMN = "part"
# Calendar partitions wrap around at this count, which bounds the manifest size for any input.
CALENDAR_PARTITIONS = 4096


def partition_by_hash(spark: SparkSession, keys: Sequence[str]) -> str:
    """Hash-partition by key, with one partition per core of the cluster that creates the table."""
    return f"pmod(xxhash64({identifier_list(keys)}), {spark.sparkContext.defaultParallelism})"


def partition_by_period(period_expr: str) -> str:
    """Partition by an integer expression that counts days or months."""
    return f"coalesce(pmod({period_expr}, {CALENDAR_PARTITIONS}), 0)"


def partition_by_day(timestamp_col: str) -> str:
    """Partition by the UTC day of a timestamp column."""
    return partition_by_period(period_number(quoted(timestamp_col), MICROS_PER_DAY))


class StoredTable:
    """A versioned table at ``path``; the integer SQL expression ``partitioning`` is fixed at creation.

    Each increment has a ``position`` that increases monotonically within its feed, such as a batch
    ID. The table records the last committed position and skips increments at or before it.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str = "0"):
        self._spark = spark
        self._path = path
        self._versions = DocumentLog(spark, join_path(path, "versions"))
        self._manifest = self._versions.latest() or {
            "partitioning": partitioning,
            "files": {},
        }

    @property
    def exists(self) -> bool:
        return "schema" in self._manifest

    @property
    def position(self) -> int | None:
        """The last committed feed position, or None before the first increment."""
        return self._manifest.get("position")

    def has_passed(self, position: int | None) -> bool:
        """Return whether this increment is already committed; None denotes the initial load."""
        if position is None:
            return self.exists
        return self.position is not None and position <= self.position

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition IDs that ``rows`` map to."""
        partition_ids = rows.selectExpr(self._manifest["partitioning"]).distinct()
        return [partition_id for (partition_id,) in partition_ids.collect()]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._read(self._manifest, partitions)

    def read_near(self, rows: DataFrame, key: str) -> DataFrame:
        """Read stored rows within the partitions and integer ``key`` range covered by ``rows``.

        IDs tend to increase, so the range filter lets the scan skip nearly all older row groups.
        """
        key_ranges = aggregate(
            self._placed(rows), [_PARTITION_COLUMN], lo=f"min({key})", hi=f"max({key})"
        ).collect()
        min_key = min((key_range.lo for key_range in key_ranges), default=0)
        max_key = max((key_range.hi for key_range in key_ranges), default=0)
        pruned_df = self.read(key_range[_PARTITION_COLUMN] for key_range in key_ranges)
        return pruned_df.where(
            f"{key} BETWEEN {literal(min_key)} AND {literal(max_key)}"
        )

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of the given version, numbered from 0."""
        return self._read(self._versions.get(version), None)

    def read_last_increment(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        last_write_id = self._manifest["last_write"]
        files = {
            part: [last_write_id]
            for part, write_ids in self._manifest["files"].items()
            if last_write_id in write_ids
        }
        return self._read(self._manifest | {"files": files}, None)

    def expired_folders(
        self, n_versions: int = 1, also_keep: Iterable[int] = ()
    ) -> list[str]:
        """List folders that neither the last ``n_versions`` nor the ``also_keep`` versions reference.

        They can be deleted once their readers have finished. In-progress writes are never listed.
        """
        versions = range(self._manifest.get("version", -1) + 1)
        retained_versions = {*versions[-n_versions:], *also_keep}
        retained_folders, candidate_folders = set(), set()
        for version in versions:
            folders = self._folders(self._versions.get(version)["files"])
            (
                retained_folders if version in retained_versions else candidate_folders
            ).update(folders)
        return sorted(candidate_folders - retained_folders)

    def append(
        self,
        rows: DataFrame,
        position: int | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows, unless ``position`` is already committed.

        Small writes in partitions that have reached ``MAX_WRITES`` are first merged via ``compact``.
        """
        if self.has_passed(position):
            return
        files = self._manifest["files"]
        small_writes = {
            part: self._small_writes(part)
            for part in files
            if len(files[part]) >= MAX_WRITES
        }
        if small_writes:
            compacted_df = compact(
                self._read(self._manifest | {"files": small_writes}, None)
            )
            self._commit(small_writes, self._rebalanced(compacted_df), self.position)
        self._commit({}, self._rebalanced(rows), position)

    def replace(
        self, partitions: Iterable[int], rows: DataFrame, position: int
    ) -> None:
        """Atomically clear ``partitions`` and add rows, unless ``position`` is already committed."""
        if not self.has_passed(position):
            self._commit(
                self._writes(self._manifest, partitions),
                self._rebalanced(rows),
                position,
            )

    def merge(
        self, rows: DataFrame, keys: Sequence[str], reducer: Reducer, position: int
    ) -> None:
        """Merge rows into the affected partitions, unless ``position`` is already committed.

        ``reducer`` returns one row per key. It runs on the new rows first to avoid key skew in the
        single shuffle that combines them with stored rows and clusters the new files by key.
        """
        if self.has_passed(position):
            return
        if not self.exists:
            self.append(reducer(rows, keys), position)
            return
        affected_partitions = self.partitions_of(rows)
        combined_df = self._placed(
            self.read(affected_partitions).unionByName(reducer(rows, keys))
        )
        merged_df = reducer(
            combined_df.repartitionByRange(_PARTITION_COLUMN, *keys),
            [_PARTITION_COLUMN, *keys],
        )
        self._commit(
            self._writes(self._manifest, affected_partitions), merged_df, position
        )

    def _small_writes(self, part: str) -> list[str]:
        """Select a partition's writes to compact, skipping old ones larger than all later ones combined.

        This limits write amplification: data is rewritten only after about as much has been appended.
        """
        write_ids = self._manifest["files"][part]
        sizes = [
            get_size_bytes(self._spark, folder)
            for folder in self._folders({part: write_ids})
        ]
        n_large = 0
        while n_large < len(write_ids) - 2 and sizes[n_large] > sum(
            sizes[n_large + 1 :]
        ):
            n_large += 1
        return write_ids[n_large:]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, **{_PARTITION_COLUMN: self._manifest["partitioning"]})

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and skewed ones are split across tasks."""
        return self._placed(rows).hint("rebalance", _PARTITION_COLUMN)

    def _commit(
        self,
        replaced_writes: WritesByPartition,
        partitioned_df: DataFrame,
        position: int | None,
    ) -> None:
        write_id = uuid.uuid4().hex
        folder = join_path(self._path, "data", write_id)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)

        files = {
            part: [
                existing_id
                for existing_id in write_ids
                if existing_id not in replaced_writes.get(part, ())
            ]
            for part, write_ids in self._manifest["files"].items()
        }
        for name in list_names(self._spark, folder, f"{_PARTITION_COLUMN}=*"):
            part = name.partition("=")[2]
            files[part] = [*files.get(part, []), write_id]
        manifest = self._manifest | {
            "version": self._manifest.get("version", -1) + 1,
            "schema": partitioned_df.drop(_PARTITION_COLUMN).schema.jsonValue(),
            "position": position,
            "files": files,
            "last_write": write_id,
        }
        self._versions.put(manifest["version"], manifest)
        self._manifest = manifest

    @staticmethod
    def _writes(manifest: dict, partitions: Iterable[int] | None) -> WritesByPartition:
        files = manifest["files"]
        return (
            files
            if partitions is None
            else {p: files.get(p, []) for p in map(str, partitions)}
        )

    def _folders(self, files: WritesByPartition) -> list[str]:
        return [
            join_path(self._path, "data", write_id, f"{_PARTITION_COLUMN}={part}")
            for part, write_ids in files.items()
            for write_id in write_ids
        ]

    def _read(self, manifest: dict, partitions: Iterable[int] | None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table at {self._path}")
        schema = StructType.fromJson(manifest["schema"])
        folders = self._folders(self._writes(manifest, partitions))
        if not folders:
            return empty_table(self._spark, schema.toNullable().toDDL())
        return self._spark.read.schema(schema).parquet(*folders)
