"""Row-level cleaning rules. Each skips missing columns and supports streaming DataFrames."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from loanloom.functions.columns import (
    data_columns,
    as_double_expr,
    numeric_columns,
    existing_columns,
    nan_to_null_expr,
)
from loanloom.functions.sql import is_in, literal, quoted
from loanloom.operators.frames import with_columns
from loanloom.operators.quantiles import exact_quantiles

Caps = Mapping[str, float]


def _derive_column_if_present(
    df: DataFrame, source: str, target: str, expression: str
) -> DataFrame:
    return with_columns(df, **{target: expression}) if source in df.columns else df


def fill_category(df: DataFrame, column: str, category: str) -> DataFrame:
    """Fill nulls with ``category``, leaving invalid values unchanged."""
    str_expr = f"CAST({quoted(column)} AS STRING)"
    return _derive_column_if_present(
        df, column, column, f"coalesce({str_expr}, {literal(category)})"
    )


def flag_sentinel(
    df: DataFrame, column: str, sentinel: float, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 where the column equals the sentinel, otherwise 0 (including nulls)."""
    return _derive_column_if_present(
        df, column, flag_col, f"IF({quoted(column)} = {literal(sentinel)}, 1L, 0L)"
    )


def replace_sentinel(
    df: DataFrame, column: str, sentinel: float, value: float
) -> DataFrame:
    """Replace the sentinel with ``value``, preserving nulls."""
    replace_expr = f"IF({quoted(column)} = {literal(sentinel)}, {literal(value)}, {quoted(column)})"
    return _derive_column_if_present(df, column, column, replace_expr)


def fit_caps(
    df: DataFrame, columns: Iterable[str], quantile: float
) -> dict[str, float]:
    """Compute the exact quantile of each column, omitting columns with no values."""
    return {
        name: q.values[0]
        for name, q in exact_quantiles(df, columns, [quantile]).items()
    }


def apply_caps(df: DataFrame, caps: Caps) -> DataFrame:
    """Clip values to their column's cap. Unlike ``least``, this preserves nulls."""
    capped_exprs = {}
    for name in existing_columns(df, caps):
        value = as_double_expr(df, name)
        cap = literal(caps[name])
        capped_exprs[name] = f"IF({value} > {cap}, {cap}, {value})"
    return with_columns(df, **capped_exprs)


def cap_at_quantile(
    df: DataFrame, columns: Iterable[str], quantile: float
) -> DataFrame:
    """Cap each column at the given quantile of its values."""
    return apply_caps(df, fit_caps(df, columns, quantile))


def _fill_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    dtypes, fill_cols = dict(df.dtypes), set(columns)
    return df.selectExpr(
        *(
            (
                f"coalesce({nan_to_null_expr(df, name)}, CAST(0 AS {dtypes[name]})) AS {quoted(name)}"
                if name in fill_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def fill_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fill missing values with 0 in all numeric columns not in ``exclude``."""
    return _fill_with_zero(df, numeric_columns(df, exclude))


def fill_all(df: DataFrame) -> DataFrame:
    """Fill missing numeric, string and boolean values with 0, ``'0'`` and false, respectively."""
    dtypes = dict(df.dtypes)
    non_numeric_cols = [
        name for name in data_columns(df) if dtypes[name] in ("string", "boolean")
    ]
    return _fill_with_zero(df, numeric_columns(df) + non_numeric_cols)


def coerce_to_domain(
    df: DataFrame, column: str, allowed: Iterable[str], fallback: str
) -> DataFrame:
    """Replace nulls and values not in ``allowed`` with ``fallback``."""
    str_expr = f"CAST({quoted(column)} AS STRING)"
    return _derive_column_if_present(
        df,
        column,
        column,
        f"IF({is_in(str_expr, allowed)}, {str_expr}, {literal(fallback)})",
    )
