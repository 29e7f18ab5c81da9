"""Data quality checks for missing values, invalid categories and outliers.

Each check can run on its own. :func:`quality_findings` runs all three with shared scans.
None of them modifies the data.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from loanloom.functions.columns import (
    ROW_ID,
    data_columns,
    as_double_expr,
    string_columns,
    nan_to_null_expr,
)
from loanloom.functions.sql import is_in, literal, percentage, quoted
from loanloom.operators.frames import aggregate, melt, build_summary, with_columns
from loanloom.operators.outliers import IQR_MULTIPLIER, Fences, fit_fences

# column -> allowed values
Rules = Mapping[str, Sequence[str]]

HIGH_MISSING_PCT = 50.0
_PCT = percentage("n_rows", "table_rows")


def missing_conditions(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, str]:
    """Return a SQL condition per column that matches null or NaN values."""
    return {
        name: f"{nan_to_null_expr(df, name)} IS NULL"
        for name in data_columns(df, exclude)
    }


def invalid_conditions(df: DataFrame, rules: Rules) -> dict[str, str]:
    """Return a SQL condition matching invalid values for each string column with a non-empty rule.

    Null is never invalid. Matching is case- and whitespace-sensitive.
    """
    return {
        name: f"NOT {is_in(quoted(name), rules[name])}"
        for name in string_columns(df)
        if rules.get(name)
    }


def _count_findings(df: DataFrame, **checks: Mapping[str, str]) -> DataFrame:
    """Evaluate the count expression for each check and column, keeping counts above 0."""
    rows = (
        (literal(check), literal(name), count_expr, "count(*)")
        for check, count_exprs in checks.items()
        for name, count_expr in count_exprs.items()
    )
    schema = "check_name STRING, column_name STRING, n_rows BIGINT, table_rows BIGINT"
    return build_summary(df, schema, rows).where("n_rows > 0")


def _count_if_exprs(conditions: Mapping[str, str]) -> dict[str, str]:
    return {name: f"count_if({condition})" for name, condition in conditions.items()}


def check_missing(df: DataFrame, threshold_pct: float = HIGH_MISSING_PCT) -> DataFrame:
    """Report columns with missing values, highest missing percentage first.

    Returns column_name, missing_count, missing_pct and is_high, which compares the rounded
    percentage with the threshold.
    """
    report = _count_findings(
        df, missing=_count_if_exprs(missing_conditions(df))
    ).selectExpr(
        "column_name",
        "n_rows AS missing_count",
        f"{_PCT} AS missing_pct",
        f"{_PCT} >= {literal(threshold_pct)} AS is_high",
    )
    return report.orderBy(desc("missing_pct"), "column_name")


def check_categories(df: DataFrame, rules: Rules) -> DataFrame:
    """Return column_name and invalid_count for columns with values outside their allowed list."""
    findings = _count_findings(
        df, invalid_category=_count_if_exprs(invalid_conditions(df, rules))
    )
    return findings.selectExpr("column_name", "n_rows AS invalid_count")


def check_outliers(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return column_name and outlier_count for columns with outliers.

    Checks all numeric columns by default.
    """
    conditions = _outlier_conditions(df, fit_fences(df, columns, multiplier))
    findings = _count_findings(df, outlier=_count_if_exprs(conditions))
    return findings.selectExpr("column_name", "n_rows AS outlier_count")


def _outlier_conditions(df: DataFrame, fences: Mapping[str, Fences]) -> dict[str, str]:
    return {
        name: f"{as_double_expr(df, name)} NOT BETWEEN {literal(f.low)} AND {literal(f.high)}"
        for name, f in fences.items()
        if f.has_spread
    }


def quality_findings(
    df: DataFrame,
    rules: Rules,
    threshold_pct: float = HIGH_MISSING_PCT,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Run all three checks and return check_name, column_name, n_rows, pct and is_warning.

    Once the fences are fitted, all counts are computed in a single scan.
    """
    fences = fit_fences(df, multiplier=multiplier)
    numeric_missing_exprs = {
        name: f"count(*) - {f.n_values}" for name, f in fences.items()
    }
    counts = _count_findings(
        df,
        missing=_count_if_exprs(missing_conditions(df)) | numeric_missing_exprs,
        invalid_category=_count_if_exprs(invalid_conditions(df, rules)),
        outlier=_count_if_exprs(_outlier_conditions(df, fences)),
    )
    findings = with_columns(counts, pct=_PCT).drop("table_rows")
    is_high_missing = f"check_name = 'missing' AND pct >= {literal(threshold_pct)}"
    return with_columns(
        findings, is_warning=f"check_name = 'invalid_category' OR {is_high_missing}"
    )


def invalid_values(df: DataFrame, rules: Rules) -> DataFrame:
    """Return column_name, invalid_value, n_rows and first_row_id per distinct invalid value."""
    invalid_exprs = {
        name: f"IF({condition}, {quoted(name)}, NULL)"
        for name, condition in invalid_conditions(df, rules).items()
    }
    values = melt(df, invalid_exprs, "STRING", keep=[ROW_ID]).where("value IS NOT NULL")
    counts = aggregate(
        values,
        ["column_name", "value"],
        n_rows="count(*)",
        first_row_id=f"min({ROW_ID})",
    )
    return counts.withColumnRenamed("value", "invalid_value")
