"""Jobs that join applicants to their previous credits and monthly credit statuses.

Statuses are aggregated per credit and credits per applicant before each join, so every join is
one-to-one, regardless of how many rows share a placeholder credit or applicant ID.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import existing_columns
from loanloom.operators.frames import aggregate, union_reports, with_columns
from loanloom.plans.cleaning import deduplicate_applications
from loanloom.plans.history import (
    IN_ARREARS,
    deduplicate_credits,
    deduplicate_monthly_statuses,
)
from loanloom.plans.risk import compute_default_rates
from loanloom.recipe import APPLICANT, BALANCE, BUREAU, CREDIT, LABEL, MONTH, TRAIN
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.tables import read_tables, write_table

PROFILES_TABLE = "applicant_credit_profile"

_CREDIT_AGGREGATES = {
    "n_credits": "count(*)",
    "n_active": "count_if(credit_active = 'Active')",
    "n_overdue": "count_if(days_overdue > 0)",
    "total_granted": "sum(amt_granted)",
    "total_debt": "sum(amt_debt)",
}
_MONTH_AGGREGATES = {"n_months": "sum(n_months)", "n_arrears": "sum(n_arrears)"}


def get_applicants_with_id(applications: DataFrame) -> DataFrame:
    """Return the first application for each non-null applicant ID."""
    return deduplicate_applications(applications.where(f"{APPLICANT} IS NOT NULL"))


def aggregate_credits_by_applicant(
    credits: DataFrame, /, **extra_aggregates: str
) -> DataFrame:
    """Compute counts, sums and extra aggregates per applicant from :func:`deduplicate_credits`."""
    credits_with_applicant = credits.where(f"{APPLICANT} IS NOT NULL")
    return aggregate(
        credits_with_applicant, [APPLICANT], **_CREDIT_AGGREGATES, **extra_aggregates
    )


def fill_missing_credit_totals(df: DataFrame) -> DataFrame:
    """Fill null totals with 0 after an outer join to :func:`aggregate_credits_by_applicant`."""
    return df.fillna(
        0, subset=existing_columns(df, [*_CREDIT_AGGREGATES, *_MONTH_AGGREGATES])
    )


def with_credit_profile(
    applicants: DataFrame, bureau: DataFrame, balance: DataFrame
) -> DataFrame:
    """Add credit, debt and arrears metrics to a table with one or a few rows per applicant."""
    status_summary = aggregate(
        deduplicate_monthly_statuses(balance),
        [CREDIT],
        n_months="count(*)",
        n_arrears=f"count_if({IN_ARREARS})",
        worst_status="max(band)",
        worst_recent_status=f"max(band) FILTER (WHERE {MONTH} BETWEEN -11 AND 0)",
    )
    credit_summary = aggregate_credits_by_applicant(
        deduplicate_credits(bureau).join(status_summary, CREDIT, "left"),
        last_opened="max(days_opened)",
        **_MONTH_AGGREGATES,
        worst_status="max(worst_status)",
        worst_recent_status="max(worst_recent_status)",
    )
    return fill_missing_credit_totals(
        applicants.join(credit_summary, APPLICANT, "left")
    )


def applicant_credit_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the risk analysis base table with each applicant's credits, debts and arrears."""
    tables = read_tables(spark, data_dir)
    applicants = union_reports(
        {name: tables[name] for name in recipe.APPLICATION_TABLES},
        lambda _, df: get_applicants_with_id(df).select(
            existing_columns(df, [APPLICANT, LABEL])
        ),
    )
    profiles = with_credit_profile(
        applicants, tables[BUREAU], tables[BALANCE]
    ).selectExpr("table_name", "* EXCEPT (table_name, n_overdue, worst_recent_status)")
    return write_table(
        profiles, resolve_work_folder(spark, work_dir, "profiles"), PROFILES_TABLE
    )


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by worst arrears on previous credits, all-time and in the last year."""
    tables = read_tables(spark, data_dir, [TRAIN, BUREAU, BALANCE])
    applicants = get_applicants_with_id(tables[TRAIN]).where(recipe.IS_LABELLED)
    lookbacks = with_credit_profile(
        applicants.select(APPLICANT, LABEL), tables[BUREAU], tables[BALANCE]
    ).selectExpr(
        LABEL,
        "n_credits",
        "stack(2, 'all', worst_status, 'last_12', worst_recent_status) AS (lookback, worst)",
    )
    history_expr = (
        "IF(n_credits = 0, 'no_credit', coalesce(string(worst), 'no_status'))"
    )
    return compute_default_rates(
        with_columns(lookbacks, history=history_expr), ["lookback", "history"]
    )
