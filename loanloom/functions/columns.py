"""Helpers for selecting columns by type and treating NaN values as null."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from loanloom.functions.sql import quoted

# Unique row identifier that increases in source order. Never treated as a data column.
ROW_ID = "row_id"


def _columns_of_type(
    df: DataFrame, dtype: type | tuple, exclude: Collection[str]
) -> list[str]:
    excluded = {ROW_ID, *exclude}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in excluded
    ]


def data_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return column names in schema order, omitting the row ID and any in ``exclude``."""
    return _columns_of_type(df, DataType, exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of integer, floating-point and decimal data columns (not booleans)."""
    return _columns_of_type(df, NumericType, exclude)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of float and double data columns, which can contain NaN."""
    return _columns_of_type(df, (FloatType, DoubleType), ())


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of string data columns."""
    return _columns_of_type(df, StringType, exclude)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` present in the DataFrame."""
    return [name for name in columns if name in df.columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def nan_to_null_expr(df: DataFrame, column: str) -> str:
    """Build an expression that replaces NaN with null, preserving the column's type."""
    is_float = isinstance(df.schema[column].dataType, (FloatType, DoubleType))
    return f"nanvl({quoted(column)}, NULL)" if is_float else quoted(column)


def as_double_expr(df: DataFrame, column: str) -> str:
    """Build an expression that casts the column to double, replacing NaN with null."""
    return f"CAST({nan_to_null_expr(df, column)} AS DOUBLE)"


def content_checksum(df: DataFrame) -> str:
    """Build an order-independent checksum aggregate in which duplicate rows do not cancel out."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    return f"bigint(coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28))), 0) % {2**63 - 1})"
