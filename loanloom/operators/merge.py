"""Incremental merges into a stored table, at a cost proportional to the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.operators.dedup import keep_first
from loanloom.sources.stored_table import StoredTable


def insert_if_absent(
    table: StoredTable, df: DataFrame, key: str, position: int
) -> None:
    """Append the rows of ``df`` whose key is not already in the table.

    ``df`` must have one row per integer ``key``, and equal keys must map to the same partition.
    """
    if table.exists and not table.has_passed(position):
        df = df.join(table.read_near(df, key), key, "left_anti").select(df.columns)
    table.append(df, position)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the first row per key in the SQL sort order ``order``.

    Upserts only append and reads deduplicate; compaction eventually removes superseded rows. The
    result is the same however the rows are ordered, duplicated or split into batches.
    """

    offers: StoredTable
    keys: Sequence[str]
    order: str

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the first row per key."""
        return keep_first(df, self.keys, self.order)

    def upsert(self, df: DataFrame, position: int) -> None:
        """Upsert the rows of ``df``, unless the table has already passed ``position``."""
        self.offers.append(self.winners(df), position, compact=self.winners)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.winners(self.offers.read())
