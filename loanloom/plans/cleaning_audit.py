"""Audit reports on how cleaning changes table shapes, values and distributions."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import data_columns, numeric_columns, existing_columns
from loanloom.functions.sql import is_in, literal, quoted
from loanloom.operators.cleaning import Caps
from loanloom.operators.dedup import count_duplicates
from loanloom.operators.frames import (
    melt_numbers,
    aggregate_per_column,
    union_reports,
    build_summary,
    union_all,
    with_null_row,
)
from loanloom.operators.outliers import fit_fences, outlier_bounds
from loanloom.plans.cleaning import (
    clean_applications,
    clean_table,
    deduplicate_applications,
    fit_amount_caps,
)
from loanloom.recipe import APPLICANT, BUREAU, LABEL, TRAIN
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_table, read_tables

_AUDIT_SCHEMA = (
    "column_name STRING, rule_name STRING, n_changed BIGINT, amount_removed DOUBLE"
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table before and after cleaning."""

    def compute_shape(name: str, raw_df: DataFrame) -> DataFrame:
        if name in recipe.APPLICATION_TABLES:
            counts = count_duplicates(raw_df, [APPLICANT])
        else:
            counts = raw_df.selectExpr("count(*) AS n_rows", "count(*) AS n_keys")
        return counts.selectExpr(
            "n_rows AS raw_rows",
            f"{literal(len(data_columns(raw_df)))} AS raw_cols",
            "n_keys AS clean_rows",
            f"{literal(len(data_columns(clean_table(name, raw_df, caps={}))))} AS clean_cols",
        )

    return union_reports(read_tables(spark, data_dir), compute_shape)


def _audit_row_exprs(
    column: str, rule: str, condition: str, amount_removed: str = "NULL"
) -> list[str]:
    return [literal(column), literal(rule), f"count_if({condition})", amount_removed]


def _audit_zero_fills(df: DataFrame, columns: list[str]) -> DataFrame:
    audit_rows = (
        _audit_row_exprs(name, "fill_zero", f"{quoted(name)} IS NULL")
        for name in columns
    )
    return build_summary(df, _AUDIT_SCHEMA, audit_rows)


def _audit_application_changes(raw_df: DataFrame, caps: Caps) -> DataFrame:
    audit_rows = []
    if "code_gender" in raw_df.columns:
        audit_rows.append(
            _audit_row_exprs("code_gender", "fill_category", "code_gender IS NULL")
        )
    if "days_employed" in raw_df.columns:
        is_sentinel = f"days_employed = {recipe.UNEMPLOYED_SENTINEL}"
        audit_rows.append(
            _audit_row_exprs("days_employed", "replace_sentinel", is_sentinel)
        )
    for name in existing_columns(raw_df, caps):
        excess = f"{quoted(name)} - {literal(caps[name])}"
        audit_rows.append(
            _audit_row_exprs(
                name, "cap", f"{excess} > 0", f"sum(greatest({excess}, 0))"
            )
        )
    dedup_audit = count_duplicates(raw_df, [APPLICANT]).selectExpr(
        f"'{APPLICANT}' AS column_name",
        "'drop_duplicate' AS rule_name",
        "n_dropped AS n_changed",
    )
    fill_audit = _audit_zero_fills(
        deduplicate_applications(raw_df), numeric_columns(raw_df, exclude=[LABEL])
    )
    return union_all(
        [build_summary(raw_df, _AUDIT_SCHEMA, audit_rows), dedup_audit, fill_audit]
    )


def _compute_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values changed and rows dropped by cleaning, per column and rule."""
    tables = read_tables(spark, data_dir)
    caps = fit_amount_caps(tables[TRAIN])

    def audit_table(name: str, raw_df: DataFrame) -> DataFrame:
        if name in recipe.APPLICATION_TABLES:
            return _audit_application_changes(raw_df, caps)
        if name == BUREAU:
            return _audit_zero_fills(raw_df, data_columns(raw_df))
        is_invalid = f"{is_in('status', recipe.STATUS_CODES)} IS NOT TRUE"
        audit_rows = [
            _audit_row_exprs(column, "coerce_status", is_invalid)
            for column in existing_columns(raw_df, ["status"])
        ]
        return build_summary(raw_df, _AUDIT_SCHEMA, audit_rows)

    return union_reports(tables, audit_table).where("n_changed > 0")


def _distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    lower_bound, upper_bound = outlier_bounds(fit_fences(df, columns), columns)
    return aggregate_per_column(
        melt_numbers(with_null_row(df), columns),
        columns,
        n_values="count(value)",
        n_zero="count_if(value = 0)",
        mean_value="avg(value)",
        std_dev="stddev_samp(value)",
        n_outliers=f"count_if(value < {lower_bound} OR value > {upper_bound})",
    )


def cleaning_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric training columns before and after cleaning: zeros, mean, stddev, outliers."""
    train = read_table(spark, data_dir, TRAIN)
    columns = numeric_columns(train, exclude=[APPLICANT, LABEL])
    cleaned = clean_applications(train, fit_amount_caps(train)).selectExpr(
        *map(quoted, columns)
    )
    stages = {"raw": train, "clean": materialize(cleaned)}
    return union_reports(
        stages, lambda _, df: _distribution(df, columns), label="stage"
    )
