"""Exploratory risk analysis of the training applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from loanloom import recipe
from loanloom.functions.columns import numeric_columns, string_columns
from loanloom.functions.sql import literal, quoted
from loanloom.operators.binning import (
    fit_decile_cuts,
    melt_into_deciles,
    summarise_bins,
)
from loanloom.operators.correlation import pairwise_correlations
from loanloom.operators.frames import (
    aggregate,
    lookup_by_slot,
    constant_table,
    melt_numbers,
    melt_strings,
    with_columns,
)
from loanloom.operators.ranking import discrimination_metrics, grouped_quantiles
from loanloom.plans.cleaning import (
    clean_applications,
    fill_gender,
    deduplicate_applications,
    fit_amount_caps,
)
from loanloom.recipe import APPLICANT, FREE_TEXT_COLUMN, IS_LABELLED, LABEL, TEST, TRAIN
from loanloom.session import run_concurrently
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_table, read_tables

CUBE_DIMENSIONS = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_education_type",
)
# Lower bound on bin proportions, so the population stability index is defined for empty bins.
_MIN_SHARE = 0.0001


def compute_default_rates(
    labelled: DataFrame, keys: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Compute any ``extra_aggs``, plus n_applicants, n_defaults and default_rate, per group."""
    counts = aggregate(
        labelled,
        keys,
        **extra_aggs,
        n_applicants="count(*)",
        n_defaults=f"count_if({LABEL} = 1)",
    )
    return with_columns(counts, default_rate="n_defaults / n_applicants")


def _read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, TRAIN)
    return fill_gender(deduplicate_applications(train).where(IS_LABELLED))


def _read_and_clean_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, TRAIN)
    return clean_applications(train, fit_amount_caps(train))


def _materialize_labelled_rows(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the labelled rows to avoid repeating deduplication on every scan."""
    return materialize(
        cleaned.where(IS_LABELLED).selectExpr(LABEL, *map(quoted, columns))
    )


def _with_column_totals(bins: DataFrame, /, **agg_exprs: str) -> DataFrame:
    """Broadcast-join per-column aggregates; a window would send a column's bins to one task."""
    column_totals = aggregate(bins, ["column_name"], **agg_exprs)
    return bins.join(broadcast(column_totals), "column_name")


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of each categorical value and its lift over the overall rate."""
    labelled = _read_labelled_applicants(spark, data_dir)
    melted = melt_strings(
        labelled, string_columns(labelled, exclude=[FREE_TEXT_COLUMN]), keep=[LABEL]
    )
    rates = compute_default_rates(melted, ["column_name", "value"]).withColumnRenamed(
        "value", "category"
    )
    with_overall = _with_column_totals(
        rates, overall="sum(n_defaults) / sum(n_applicants)"
    )
    return with_columns(with_overall, lift="try_divide(default_rate, overall)").drop(
        "overall"
    )


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of default rates by contract type, gender, income type and education.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. Applicants are
    pre-aggregated at the finest grain before expansion into the 16 grouping sets.
    """
    preaggregated = compute_default_rates(
        _read_labelled_applicants(spark, data_dir), CUBE_DIMENSIONS
    )
    cube = preaggregated.cube(*CUBE_DIMENSIONS).agg(
        expr("bigint(grouping_id()) AS rolled_up"),
        expr("sum(n_applicants) AS n_applicants"),
        expr("sum(n_defaults) AS n_defaults"),
    )
    return cube.selectExpr(
        "rolled_up", "* EXCEPT (rolled_up)", "n_defaults / n_applicants AS default_rate"
    )


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per exact decile of the main numeric columns, after cleaning."""
    labelled = _materialize_labelled_rows(
        _read_and_clean_train(spark, data_dir), recipe.MAIN_RISK_COLUMNS
    )
    cuts = fit_decile_cuts(labelled, recipe.MAIN_RISK_COLUMNS)
    binned = with_columns(
        melt_into_deciles(labelled, cuts, keep=[LABEL]), decile="bin + 1L"
    )
    return compute_default_rates(
        binned,
        ["column_name", "decile"],
        min_value="min(value)",
        max_value="max(value)",
    )


def risk_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's information value (IV), a measure of how well it predicts default.

    Both class counts in each bin are smoothed by adding 0.5 to keep the weight of evidence finite.
    """
    cleaned = _read_and_clean_train(spark, data_dir)
    numeric_cols = numeric_columns(
        cleaned, exclude=[APPLICANT, LABEL, "flag_unemployed"]
    )
    categorical_cols = string_columns(cleaned, exclude=[FREE_TEXT_COLUMN])
    labelled = _materialize_labelled_rows(cleaned, numeric_cols + categorical_cols)
    bins = summarise_bins(
        labelled,
        fit_decile_cuts(labelled, numeric_cols),
        categorical_cols,
        [LABEL],
        bad=f"count_if({LABEL} = 1) + 0.5D",
        good=f"count_if({LABEL} = 0) + 0.5D",
    )
    shares = _with_column_totals(
        bins, all_bad="sum(bad)", all_good="sum(good)"
    ).selectExpr("column_name", "bad / all_bad AS b", "good / all_good AS g")
    return aggregate(
        shares,
        ["column_name"],
        n_bins="count(*)",
        information_value="sum((g - b) * ln(g / b))",
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the training and test sets.

    ``psi`` is the population stability index, binned by training decile or by category.
    """
    tables = read_tables(spark, data_dir, recipe.APPLICATION_TABLES)
    train, test = tables[TRAIN], tables[TEST]
    numeric_cols = numeric_columns(train, exclude=[APPLICANT, LABEL])
    cuts, n_train, n_test = run_concurrently(
        spark, lambda: fit_decile_cuts(train, numeric_cols), train.count, test.count
    )
    combined = with_columns(train, is_test="FALSE").unionByName(
        with_columns(test, is_test="TRUE"), allowMissingColumns=True
    )
    shares = summarise_bins(
        combined.where(literal(n_train > 0 and n_test > 0)),
        cuts,
        string_columns(train, exclude=[FREE_TEXT_COLUMN]),
        ["is_test"],
        train_share=f"count_if(NOT is_test) / {n_train}",
        test_share=f"count_if(is_test) / {n_test}",
    )
    expected, actual = (
        f"greatest({share}, {literal(_MIN_SHARE)})"
        for share in ("train_share", "test_share")
    )
    return aggregate(
        shares,
        ["column_name"],
        n_bins="count(*)",
        psi=f"sum(({actual} - {expected}) * ln({actual} / {expected}))",
        train_missing="sum(IF(bin IS NULL, train_share, 0))",
        test_missing="sum(IF(bin IS NULL, test_share, 0))",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between cleaned numeric columns, including the default label."""
    cleaned = _read_and_clean_train(spark, data_dir)
    labelled = _materialize_labelled_rows(
        cleaned, numeric_columns(cleaned, exclude=[APPLICANT, LABEL])
    )
    return pairwise_correlations(labelled, labelled.columns)


def amount_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms of the cleaned amounts, with default counts per bin."""
    amounts = materialize(
        _read_and_clean_train(spark, data_dir).select(LABEL, *recipe.CAPPED_AMOUNTS)
    )
    melted = melt_numbers(amounts, recipe.CAPPED_AMOUNTS, keep=[LABEL])
    ranges = sorted(
        aggregate(melted, ["slot"], lo="min(value)", hi="max(value)").collect()
    )
    lo, hi = (
        lookup_by_slot([row[bound] for row in ranges], "DOUBLE")
        for bound in ("lo", "hi")
    )
    bin_expr = f"floor({n_bins} * (value - {lo}) / ({hi} - {lo}))"
    binned = with_columns(
        melted, bin_no=f"IF({hi} = {lo}, 0, least({n_bins - 1}, {bin_expr}))"
    )
    counts = compute_default_rates(binned, ["column_name", "bin_no"]).drop(
        "default_rate"
    )
    bin_rows = (
        (name, bin_no, row.lo + bin_no * (row.hi - row.lo) / n_bins)
        for name, row in zip(recipe.CAPPED_AMOUNTS, ranges)
        for bin_no in range(n_bins)
    )
    all_bins = constant_table(
        spark, "column_name STRING, bin_no BIGINT, bin_start DOUBLE", bin_rows
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").fillna(0)


def branch_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the cleaned amounts per branch and contract type."""
    group_cols = ["branch_code", "name_contract_type"]
    melted = melt_numbers(
        _read_and_clean_train(spark, data_dir), recipe.CAPPED_AMOUNTS, keep=group_cols
    )
    probabilities = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    quartiles = grouped_quantiles(
        melted, [*group_cols, "column_name"], "value", probabilities
    )
    return quartiles.withColumnRenamed("n_values", "n_applicants")


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and KS for each external score. Lower scores indicate higher risk."""
    scores = melt_numbers(
        _read_labelled_applicants(spark, data_dir), recipe.EXTERNAL_SCORES, [LABEL]
    )
    metrics = discrimination_metrics(
        with_columns(scores, risk="-value"), ["column_name"], "risk", LABEL
    )
    score_names = constant_table(
        spark, "column_name STRING", zip(recipe.EXTERNAL_SCORES)
    )
    return score_names.join(metrics, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n_positive, 0) AS n_defaults",
        "coalesce(n_negative, 0) AS n_others",
        "auc",
        "ks",
    )
