"""DataFrame helpers shared by most operators. Expressions are SQL strings."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import float_columns, as_double_expr, nan_to_null_expr
from loanloom.functions.sql import literal, quoted
from loanloom.session import map_concurrently


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace or append columns in one projection."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    agg_columns = (
        F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregations.items()
    )
    return df.groupBy(*map(quoted, keys)).agg(*agg_columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    return with_columns(
        df, **{name: nan_to_null_expr(df, name) for name in float_columns(df)}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_reports(
    dfs: Mapping[str, DataFrame],
    build_report: Callable[[str, DataFrame], DataFrame],
    label: str = "table_name",
) -> DataFrame:
    """Run ``build_report(name, df)`` concurrently for each DataFrame and union the results.

    The ``label`` column holds the name of each row's source DataFrame.
    """

    def build_labelled_report(name: str) -> DataFrame:
        return build_report(name, dfs[name]).selectExpr(
            f"{literal(name)} AS {quoted(label)}", "*"
        )

    spark = next(iter(dfs.values())).sparkSession
    return union_all(map_concurrently(spark, dfs, build_labelled_report).values())


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def build_summary(
    df: DataFrame, schema: str, rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Build a report whose cells are aggregates over all of ``df``, in a single scan.

    Every report row is returned even when ``df`` is empty.
    """
    column_arrays = ", ".join(f"array({', '.join(exprs)})" for exprs in zip(*rows))
    if not column_arrays:
        return empty_table(df.sparkSession, schema)
    report = aggregate(
        df, [], rows=f"CAST(arrays_zip({column_arrays}) AS ARRAY<STRUCT<{schema}>>)"
    )
    return report.selectExpr("inline(rows)")


def constant_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from rows of Python constants."""
    return spark.sql(
        f"SELECT inline(CAST({literal(list(rows))} AS ARRAY<STRUCT<{schema}>>))"
    )


def melt(
    df: DataFrame,
    expressions: Mapping[str, str],
    data_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and expression: ``keep``, slot, value and column_name.

    ``slot`` is the position of the name in ``expressions``. It indexes per-column constants and is
    a cheaper grouping key than the name.
    """
    array_expr = f"CAST(array({', '.join(expressions.values())}) AS ARRAY<{data_type}>)"
    melted = df.selectExpr(
        *map(quoted, keep), f"posexplode({array_expr}) AS (slot, value)"
    )
    return melted.selectExpr(
        "*", f"{lookup_by_slot(list(expressions), 'STRING')} AS column_name"
    )


def melt_numbers(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """:func:`melt` numeric columns into doubles, converting NaN to null."""
    return melt(
        df, {name: as_double_expr(df, name) for name in columns}, "DOUBLE", keep
    )


def melt_strings(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """:func:`melt` string columns."""
    return melt(df, {name: quoted(name) for name in columns}, "STRING", keep)


def aggregate_per_column(
    melted: DataFrame, columns: Iterable[str], /, **aggregations: str
) -> DataFrame:
    """Return column_name and the named aggregates for each melted column that has rows."""
    name_expr = lookup_by_slot(list(columns), "STRING")
    return aggregate(melted, ["slot"], column_name=name_expr, **aggregations).drop(
        "slot"
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that every column has at least one row after melting."""
    return union_all([df, df.sparkSession.range(0, 1, 1, 1).select()])


def lookup_by_slot(constants: list, data_type: str) -> str:
    """Return a SQL expression that indexes ``constants`` by a melted row's ``slot``."""
    return f"CAST({literal(constants)} AS ARRAY<{data_type}>)[slot]"
