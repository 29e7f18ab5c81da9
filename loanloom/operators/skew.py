"""Hot key detection and skew-resistant lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType

from loanloom.functions.sql import is_in, identifier_list, quoted
from loanloom.operators.frames import aggregate, with_columns
from loanloom.session import get_conf_bytes
from loanloom.sources.scratch import materialize

# Groups with more rows than this threshold are salted across multiple tasks.
HOT_GROUP_ROWS_SETTING = "spark.loanloom.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000
# Maximum number of hot groups inlined in the query plan; larger sets are materialized and joined.
_LISTED_HOT_GROUPS = 1000
# Target bytes per aggregation task, and the hash table overhead per row.
_TASK_BYTES = 64 << 20
_HASH_ENTRY_BYTES = 48

RowFlagger = Callable[[DataFrame], DataFrame]


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
    )


def _get_salt_count(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_row_marker(
    df: DataFrame, keys: Sequence[str], n_rows: str = "1"
) -> RowFlagger | None:
    """Return a function that adds a ``_hot`` column flagging keys that are hot in ``df``.

    Return None if there are no hot keys. Groups are identified by a hash of their key, which
    supports null keys and any key type. ``n_rows`` is a SQL expression for the number of rows
    that each row of ``df`` represents.
    """
    key_hash = f"xxhash64({identifier_list(keys)})" if keys else "0L"
    sizes = aggregate(
        df.selectExpr(f"{key_hash} AS grp", f"{n_rows} AS n"), ["grp"], n="sum(n)"
    )
    hot_groups = sizes.where(f"n > {_get_hot_group_threshold(df)}").select("grp")
    hot_hashes = [
        row.grp for row in hot_groups.orderBy("grp").take(_LISTED_HOT_GROUPS + 1)
    ]
    if not hot_hashes:
        return None
    if len(hot_hashes) <= _LISTED_HOT_GROUPS:
        return lambda rows: with_columns(rows, _hot=is_in(key_hash, hot_hashes))

    n_salts = _get_salt_count(df)
    salted_groups = materialize(hot_groups).selectExpr(
        "grp AS _group", f"explode(sequence(0, {n_salts - 1})) AS _salt", "TRUE AS _hot"
    )

    def flag_hot_rows(rows: DataFrame) -> DataFrame:
        salted_rows = with_columns(
            rows, _group=key_hash, _salt=f"spark_partition_id() % {n_salts}"
        )
        joined = salted_rows.join(
            salted_groups.hint("merge"), ["_group", "_salt"], "left"
        )
        return joined.drop("_group", "_salt").fillna(False, ["_hot"])

    return flag_hot_rows


def _row_size_expr(df: DataFrame) -> str:
    """Build SQL to estimate a row's uncompressed size, which can be 100x its size in Parquet."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)) or not isinstance(
            data_type, AtomicType
        ):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
            )
    return " + ".join(size_exprs)


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Hash-partition on all columns, choosing the partition count from the in-memory size.

    Spark sizes tasks by compressed bytes, which for narrow rows means millions of groups per task.
    """
    n_bytes = df.selectExpr(
        f"coalesce(sum({_row_size_expr(df)} + {_HASH_ENTRY_BYTES}), 0)"
    ).first()[0]
    n_partitions = max(
        n_bytes // _TASK_BYTES + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *map(quoted, df.columns))


class LookupTable:
    """A materialized lookup table with one row per join key, for joining to skewed data.

    The table is broadcast if its measured size is within the session's broadcast threshold.
    Otherwise a shuffle join is used, with hot keys salted across all shuffle partitions.
    Providing per-key row counts in a ``_rows`` column avoids scanning the input for hot keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._stored = materialize(table)
        self.table = self._stored.drop("_rows")
        broadcast_limit = get_conf_bytes(
            table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        n_bytes, self._most_rows = self._stored.selectExpr(
            f"coalesce(sum({_row_size_expr(self.table)}), 0)",
            "max(_rows)" if "_rows" in table.columns else "NULL",
        ).first()
        self.is_empty = n_bytes == 0
        self._is_small = n_bytes <= broadcast_limit

    def attach(
        self,
        rows: DataFrame,
        spread_by: str,
        how: str = "left",
        crowded: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``rows``.

        The salt is derived from the ``spread_by`` column, which must vary within a hot key.
        Pass the known skewed subset of ``rows`` as ``crowded`` to limit the hot key scan to it.
        """
        if self._is_small:
            joined = rows.join(broadcast(self.table), self.keys, how)
        else:
            flag_hot_rows = self._hot_row_marker(rows if crowded is None else crowded)
            joined = self._shuffle_join(rows, flag_hot_rows, spread_by, how)
        added_columns = [name for name in joined.columns if name not in rows.columns]
        return joined.selectExpr(*map(quoted, rows.columns + added_columns))

    def _hot_row_marker(self, rows: DataFrame) -> RowFlagger | None:
        if self._most_rows is None:
            return hot_row_marker(rows, self.keys)
        if self._most_rows > _get_hot_group_threshold(rows):
            return hot_row_marker(self._stored, self.keys, "_rows")
        return None

    def _shuffle_join(
        self,
        rows: DataFrame,
        flag_hot_rows: RowFlagger | None,
        spread_by: str,
        how: str,
    ) -> DataFrame:
        if flag_hot_rows is None:
            return rows.join(self.table.hint("merge"), self.keys, how)
        n_salts = _get_salt_count(rows)
        row_salt_expr = f"IF(_hot, pmod(hash({quoted(spread_by)}), {n_salts}), 0)"
        lookup_salt_expr = f"explode(sequence(0, IF(_hot, {n_salts - 1}, 0)))"
        salted_lookup = with_columns(
            flag_hot_rows(self.table), _salt=lookup_salt_expr
        ).drop("_hot")
        return (
            with_columns(flag_hot_rows(rows), _salt=row_salt_expr)
            .join(salted_lookup.hint("merge"), [*self.keys, "_salt"], how)
            .drop("_hot", "_salt")
        )


def build_filtered_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> LookupTable:
    """Build a lookup of only the keys in ``rows``, so small inputs avoid a full table shuffle."""
    required_keys = LookupTable(
        with_columns(rows.select(*keys).distinct(), _rows="1"), keys
    )
    return LookupTable(
        required_keys.attach(table, spread_by=keys[0], how="left_semi"), keys
    )


def find_frequent_keys(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the non-null values.

    The output columns are key_value, n_rows and n_values (the total non-null count).
    A fixed-size sketch per task finds candidates and a second scan counts only those,
    which avoids shuffling all distinct values.
    """
    values = df.selectExpr(f"{quoted(column)} AS key_value").where(
        "key_value IS NOT NULL"
    )
    candidates = values.freqItems(["key_value"], min_share / 2).first()[0]
    is_candidate = is_in("key_value", candidates)
    masked_values = with_columns(
        values, key_value=f"IF({is_candidate}, key_value, NULL)"
    )
    counts = aggregate(masked_values, ["key_value"], n_rows="count(*)")
    # The collected list is bounded: at most 2 / min_share candidates, plus one row for other keys.
    summary = aggregate(
        counts, [], n_values="sum(n_rows)", found="collect_list(struct(*))"
    )
    return summary.selectExpr("inline(found)", "n_values").where(
        f"key_value IS NOT NULL AND n_rows >= {min_share} * n_values"
    )
