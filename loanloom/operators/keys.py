"""Primary and foreign key checks that report violations instead of raising errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from loanloom.functions.sql import any_null, quoted
from loanloom.operators.frames import aggregate, with_columns

# Number of consecutive integer key values counted in one row. Must be a power of two.
_KEY_BUCKET_WIDTH = 16


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count as ``_rows``. Null counts as a key value.

    If a composite key ends in an integer column, such as a month, consecutive values are bucketed
    and counted in one row, so that far fewer rows are held in memory and shuffled.
    """
    last_key_type = (
        df.selectExpr(quoted(keys[-1])).schema[0].dataType if len(keys) > 1 else None
    )
    if not isinstance(last_key_type, IntegralType):
        return aggregate(df, keys, _rows="count(*)")
    *leading_keys, last_key = map(quoted, keys)
    bucketed = df.selectExpr(
        *leading_keys,
        f"{last_key} & {-_KEY_BUCKET_WIDTH} AS _from",
        f"coalesce({last_key} & {_KEY_BUCKET_WIDTH - 1}, 0) AS _step",
    )
    count_exprs = ", ".join(
        f"count_if(_step = {offset})" for offset in range(_KEY_BUCKET_WIDTH)
    )
    return (
        aggregate(bucketed, [*keys[:-1], "_from"], _counts=f"array({count_exprs})")
        .selectExpr(*leading_keys, "_from", "posexplode(_counts) AS (_step, _rows)")
        .where("_rows > 0")
        .selectExpr(
            *leading_keys,
            f"CAST(_from + _step AS {last_key_type.simpleString()}) AS {last_key}",
            "_rows",
        )
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``keys`` are unique and non-null, with violation counts."""
    key_counts = with_columns(count_rows_per_key(df, keys), _has_null=any_null(keys))
    totals = aggregate(
        key_counts,
        [],
        n_rows="coalesce(sum(_rows), 0)",
        null_key_rows="coalesce(sum(_rows) FILTER (WHERE _has_null), 0)",
        duplicate_keys="count_if(NOT _has_null AND _rows > 1)",
        duplicate_rows="coalesce(sum(_rows) FILTER (WHERE NOT _has_null AND _rows > 1), 0)",
        max_key_rows="coalesce(max(_rows) FILTER (WHERE NOT _has_null), 0)",
    )
    return with_columns(totals, is_valid="null_key_rows = 0 AND duplicate_keys = 0")


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting orphans: child rows whose non-null key has no match in ``parent``.

    Both sides are reduced to one row per key before the join, so hot keys do not cause skew.
    """
    child_counts = aggregate(child, keys, _rows="count(*)")
    parent_keys = with_columns(
        parent.selectExpr(*map(quoted, keys)).distinct(), _found="TRUE"
    )
    is_orphan = f"_found IS NULL AND NOT {any_null(keys)}"
    return aggregate(
        child_counts.join(parent_keys, list(keys), "left"),
        [],
        child_rows="coalesce(sum(_rows), 0)",
        null_key_rows=f"coalesce(sum(_rows) FILTER (WHERE {any_null(keys)}), 0)",
        orphan_rows=f"coalesce(sum(_rows) FILTER (WHERE {is_orphan}), 0)",
        orphan_keys=f"count_if({is_orphan})",
    )
