"""Keep-first deduplication and duplicate key reports. Null counts as a key value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.columns import (
    ROW_ID,
    data_columns,
    float_columns,
    require_columns,
)
from loanloom.functions.sql import identifier_list, quoted
from loanloom.operators.frames import (
    aggregate,
    melt,
    nan_to_null,
    union_all,
    with_columns,
)
from loanloom.operators.keys import count_rows_per_key
from loanloom.operators.skew import LookupTable, repartition_by_size


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = ROW_ID) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in the SQL sort order ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row
    per input partition.
    """
    require_columns(df, keys)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, _rank=rank_expr).where("_rank = 1").drop("_rank")


def keep_first_and_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, with the number of duplicates removed as ``n_dropped``."""
    first_exprs = {
        name: f"min_by({quoted(name)}, {ROW_ID})" for name in data_columns(df, keys)
    }
    first_exprs[ROW_ID] = f"min({ROW_ID})"
    deduplicated = aggregate(df, keys, **first_exprs, n_dropped="count(*) - 1")
    return deduplicated.selectExpr(*map(quoted, df.columns), "n_dropped")


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of n_rows, n_keys and n_dropped (rows :func:`keep_first` would remove)."""
    require_columns(df, keys)
    return aggregate(
        count_rows_per_key(df, keys),
        [],
        n_rows="coalesce(sum(_rows), 0)",
        n_keys="count(*)",
        n_dropped="coalesce(sum(_rows - 1), 0)",
    )


def count_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :func:`count_duplicates` plus n_exact_repeats (rows identical to an earlier row)."""
    values = nan_to_null(df).drop(ROW_ID)
    distinct_count = aggregate(
        repartition_by_size(values).distinct(), [], _versions="count(*)"
    )
    counts = count_duplicates(values, keys)
    return aggregate(
        union_all([counts, distinct_count]),
        [],
        **{name: f"coalesce(sum({name}), 0)" for name in counts.columns},
        n_exact_repeats="coalesce(sum(n_rows) - sum(_versions), 0)",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Return the null-free keys that occur more than once, each with its first row id.

    The result is usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    key_counts = aggregate(
        df.dropna(subset=keys), keys, _rows="count(*)", _first=f"min({ROW_ID})"
    )
    return LookupTable(key_counts.where("_rows > 1"), keys)


def flag_duplicates(df: DataFrame, duplicate_keys: LookupTable) -> DataFrame:
    """Add ``is_repeat``, which is true for all but the first row of each duplicate key."""
    joined = duplicate_keys.attach(df, spread_by=ROW_ID)
    return with_columns(joined, is_repeat=f"coalesce({ROW_ID} > _first, FALSE)").drop(
        "_first"
    )


def find_conflicting_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that have conflicting rows, with the columns that differ."""
    duplicates = find_duplicate_keys(df, [key]).attach(
        nan_to_null(df), spread_by=ROW_ID, how="left_semi"
    )
    versions = aggregate(
        duplicates, data_columns(df), _rows="count(*)", _first=f"min({ROW_ID})"
    )

    # Adding 0 normalises -0.0 to 0.0, so that equal numbers cast to the same string.
    float_names = float_columns(df)
    string_exprs = {
        name: f"CAST({quoted(name)}{' + 0' if name in float_names else ''} AS STRING)"
        for name in data_columns(df, [key])
    }
    column_stats = aggregate(
        melt(versions, string_exprs, "STRING", keep=[key, "_rows", "_first"]),
        [key, "column_name"],
        n_rows="sum(_rows)",
        n_versions="count(*)",
        kept_row_id="min(_first)",
        differs="min(value) <> max(value) OR (count(value) > 0 AND count(value) < count(*))",
    )
    return aggregate(
        column_stats.where("differs"),
        [key, "n_rows", "n_versions", "kept_row_id"],
        differing_columns="array_join(sort_array(collect_list(column_name)), ',')",
    ).withColumnRenamed(key, "key_value")
