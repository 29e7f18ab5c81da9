"""Exact and approximate outlier reports on the raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID, numeric_columns
from loanloom.operators import outliers
from loanloom.operators.frames import union_reports
from loanloom.operators.quality import check_outliers
from loanloom.operators.quantiles import approximate_quantiles
from loanloom.plans.cleaning import describe_caps
from loanloom.recipe import APPLICANT, BUREAU, TEST, TRAIN
from loanloom.sources.tables import read_tables


def _get_amount_columns(df: DataFrame) -> list[str]:
    return [
        name for name in numeric_columns(df) if name.startswith(recipe.AMOUNT_PREFIX)
    ]


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, fences and outlier counts for numeric columns with a nonzero IQR."""
    tables = read_tables(spark, data_dir)
    report = union_reports(
        tables, lambda _, df: outliers.fence_report(df, outliers.fit_fences(df))
    )
    return report.where("q3 > q1")


def iqr_outlier_counts(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Count outliers per numeric column, omitting columns that have none."""
    tables = read_tables(spark, data_dir)
    return union_reports(
        tables, lambda _, df: check_outliers(df, multiplier=multiplier)
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List individual amounts outside their IQR fences for manual review."""

    def build_report(_: str, df: DataFrame) -> DataFrame:
        fences = outliers.fit_fences(df, _get_amount_columns(df))
        return outliers.outlier_values(df, fences, keep=[ROW_ID, APPLICANT])

    tables = read_tables(spark, data_dir, [TRAIN, TEST, BUREAU])
    return union_reports(tables, build_report).selectExpr(
        "table_name",
        ROW_ID,
        "column_name",
        APPLICANT,
        "value AS amount",
        "side",
        "fence",
    )


def iterative_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust amount fences by trimming outliers and refitting until none remain."""
    tables = read_tables(spark, data_dir, [TRAIN, BUREAU])
    return union_reports(
        tables,
        lambda _, df: outliers.trim_outliers_iteratively(df, _get_amount_columns(df)),
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using approximate quartiles, in two scans regardless of table size."""

    def build_report(_: str, df: DataFrame) -> DataFrame:
        fences = outliers.fit_fences(df, method=approximate_quantiles)
        return outliers.fence_report(df, fences).selectExpr(
            "column_name", "n_values", "q1", "q3", "n_below + n_above AS n_outliers"
        )

    return union_reports(read_tables(spark, data_dir), build_report)


def approx_quantile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount column's approximate p99 cap and the exact count of values above it."""

    def build_report(_: str, df: DataFrame) -> DataFrame:
        quantiles = approximate_quantiles(
            df, _get_amount_columns(df), [recipe.CAP_QUANTILE]
        )
        caps = describe_caps(df, {name: q.values[0] for name, q in quantiles.items()})
        return caps.select("column_name", "n_values", "cap", "n_above")

    return union_reports(read_tables(spark, data_dir, [TRAIN, BUREAU]), build_report)
