"""Read-only data quality reports on the raw source tables."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import is_in, matching_labels
from loanloom.operators import profile, quality
from loanloom.operators.frames import aggregate, union_reports, with_columns
from loanloom.operators.outliers import IQR_MULTIPLIER
from loanloom.operators.quality import HIGH_MISSING_PCT
from loanloom.recipe import APPLICANT, LABEL, TRAIN
from loanloom.sources.tables import read_category_rules, read_table, read_tables


def dq_suite(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: float = HIGH_MISSING_PCT,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Combine the missing-value, category and outlier checks on all four tables into one report."""
    rules = read_category_rules(spark, data_dir)
    return union_reports(
        read_tables(spark, data_dir),
        lambda name, df: quality.quality_findings(
            df, rules[name], threshold_pct, multiplier
        ),
    )


def missing_report(
    spark: SparkSession, data_dir: str, threshold_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Count missing values per source column, omitting columns that have none."""
    tables = read_tables(spark, data_dir)
    return union_reports(tables, lambda _, df: quality.check_missing(df, threshold_pct))


def high_missing_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Return source columns whose missing percentage is at or above the warning threshold."""
    return (
        missing_report(spark, data_dir, threshold_pct).where("is_high").drop("is_high")
    )


def top_missing(spark: SparkSession, data_dir: str, n_columns: int = 10) -> DataFrame:
    """Return the top ``n_columns`` columns of each source table, ranked by missing percentage."""
    rank_expr = "row_number() OVER (PARTITION BY table_name ORDER BY missing_pct DESC, column_name)"
    ranked = missing_report(spark, data_dir).selectExpr(
        "table_name", f"bigint({rank_expr}) AS place", "* EXCEPT (table_name)"
    )
    return ranked.where(f"place <= {n_columns}")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and default rate of each missing-value pattern in the training set."""
    train = read_table(spark, data_dir, TRAIN)
    missing_conditions = quality.missing_conditions(train, exclude=[APPLICANT, LABEL])
    # Group by bitmasks (one bit per column) so names are decoded per pattern rather than per row.
    bitmasks, is_bit_set = defaultdict(list), {}
    for position, (name, condition) in enumerate(missing_conditions.items()):
        word, bit = divmod(position, 63)
        bitmasks[f"word_{word}"].append(f"IF({condition}, {1 << bit}L, 0L)")
        is_bit_set[name] = f"getbit(word_{word}, {bit}) = 1"
    patterns = aggregate(
        with_columns(
            train, **{word: " | ".join(bits) for word, bits in bitmasks.items()}
        ),
        list(bitmasks),
        names=matching_labels(is_bit_set),
        n_rows="count(*)",
        n_labelled=f"count_if({recipe.IS_LABELLED})",
        n_defaults=f"count_if({LABEL} = 1)",
    )
    return patterns.selectExpr(
        "array_join(names, ',') AS missing_columns",
        "bigint(size(names)) AS n_columns",
        "n_rows",
        "n_labelled",
        "try_divide(n_defaults, n_labelled) AS default_rate",
    )


def invalid_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the allowed set of each categorical column."""
    rules = read_category_rules(spark, data_dir)
    tables = read_tables(spark, data_dir)
    return union_reports(
        tables, lambda name, df: quality.check_categories(df, rules[name])
    )


def invalid_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid categorical value with its frequency and first row ID."""
    rules = read_category_rules(spark, data_dir)
    tables = read_tables(spark, data_dir)
    return union_reports(
        tables, lambda name, df: quality.invalid_values(df, rules[name])
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every source column."""
    tables = read_tables(spark, data_dir)
    return union_reports(tables, lambda _, df: profile.exact_profile(df))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality to detect constant columns and non-unique keys."""
    tables = read_tables(spark, data_dir)
    return union_reports(tables, lambda _, df: profile.approximate_cardinality(df))


def preview(
    spark: SparkSession, data_dir: str, table: str = TRAIN, n_rows: int = 2
) -> DataFrame:
    """Return a table's first ``n_rows`` rows in source file order, regardless of storage layout."""
    df = read_table(spark, data_dir, table)
    # Fetching the IDs first reads one column and lets the full-width scan prune most row groups.
    first_ids = [row_id for (row_id,) in df.select(ROW_ID).orderBy(ROW_ID).take(n_rows)]
    return df.where(is_in(ROW_ID, first_ids)).orderBy(ROW_ID).limit(n_rows)
