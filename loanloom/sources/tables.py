"""Readers and writers for Parquet tables laid out as ``<folder>/<table>.parquet``."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.operators.frames import nan_to_null
from loanloom.session import map_concurrently
from loanloom.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    join_path,
    exists,
    require_paths,
)

# table -> column -> allowed values
CategoryRules = Mapping[str, Mapping[str, Sequence[str]]]

# Rules are manually maintained config that is inlined as literals in the query plan.
MAX_RULES = 100_000


def table_path(folder: str, table: str) -> str:
    """Return a table's path in a folder, which may be a single file or a directory."""
    return join_path(folder, f"{table}.parquet")


def read_table(
    spark: SparkSession, folder: str, table: str, keep_nan: bool = False
) -> DataFrame:
    """Read a table, converting NaN to null unless ``keep_nan`` is set."""
    df = spark.read.parquet(table_path(folder, table))
    return df if keep_nan else nan_to_null(df)


def read_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = recipe.SOURCE_TABLES,
    keep_nan: bool = False,
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, raising ``FileNotFoundError`` if any is missing."""
    require_paths(spark, [table_path(folder, table) for table in tables], "tables")
    return map_concurrently(
        spark, tables, lambda table: read_table(spark, folder, table, keep_nan)
    )


def write_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back."""
    path = table_path(folder, table)
    df.write.mode("overwrite").options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a completed :func:`write_table`."""
    return exists(spark, join_path(table_path(folder, table), "_SUCCESS"))


def read_category_rules(spark: SparkSession, folder: str) -> CategoryRules:
    """Read the folder's rules table as nested mappings, defaulting to ``recipe.CATEGORY_RULES``.

    A column with only null allowed values maps to an empty list.
    """
    if not exists(spark, table_path(folder, recipe.RULES_TABLE)):
        return recipe.CATEGORY_RULES
    schema = "table_name STRING, column_name STRING, allowed_value STRING"
    rows = (
        spark.read.schema(schema)
        .parquet(table_path(folder, recipe.RULES_TABLE))
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"{recipe.RULES_TABLE} holds more than {MAX_RULES} rules")
    rules = defaultdict(dict)
    for table, column, value in rows:
        allowed_values = rules[table].setdefault(column, [])
        if value is not None:
            allowed_values.append(value)
    return rules
