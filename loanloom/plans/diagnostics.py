"""Source system diagnostics: implausible values, malformed categories and late messages."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import literal, percentage
from loanloom.functions.times import utc_date
from loanloom.operators.frames import (
    aggregate,
    union_reports,
    build_summary,
    with_columns,
)
from loanloom.operators.quality import Rules, invalid_values
from loanloom.operators.ranking import grouped_quantiles
from loanloom.recipe import BALANCE, BUREAU, TEST, TRAIN
from loanloom.sources.tables import read_category_rules, read_tables

# rule name -> (required columns, violation predicate)
_APPLICATION_RULES = {
    "income_not_positive": ({"amt_income_total"}, "amt_income_total <= 0"),
    "loan_not_positive": ({"amt_credit"}, "amt_credit <= 0"),
    "instalment_above_loan": (
        {"amt_annuity", "amt_credit"},
        "amt_annuity > amt_credit",
    ),
    "employed_before_birth": (
        {"days_employed", "days_birth"},
        "days_employed < days_birth",
    ),
    "job_starts_later": (
        {"days_employed"},
        f"days_employed > 0 AND days_employed <> {recipe.UNEMPLOYED_SENTINEL}",
    ),
    "no_adult_in_household": (
        {"cnt_children", "cnt_household"},
        "cnt_children >= cnt_household",
    ),
}
PLAUSIBILITY_RULES = {
    TRAIN: _APPLICATION_RULES,
    TEST: _APPLICATION_RULES,
    BUREAU: {
        "negative_debt": ({"amt_debt"}, "amt_debt < 0"),
        "opened_after_application": ({"days_opened"}, "days_opened > 0"),
        "due_before_opened": ({"days_due", "days_opened"}, "days_due < days_opened"),
        "closed_before_opened": (
            {"days_closed", "days_opened"},
            "days_closed < days_opened",
        ),
        "active_with_closing_day": (
            {"credit_active", "days_closed"},
            "credit_active = 'Active' AND days_closed IS NOT NULL",
        ),
    },
    BALANCE: {"month_after_application": ({recipe.MONTH}, f"{recipe.MONTH} > 0")},
}

# feed -> (message id column, event time column)
_FEED_COLUMNS = {
    recipe.APPLICATION_FEED: ("event_id", "submitted_at"),
    recipe.BUREAU_CHANGES: ("change_id", "changed_at"),
    recipe.BALANCE_UPDATES: ("update_id", "reported_at"),
}


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate plausibility rules, such as a credit closing before it opened.

    These values are neither missing nor outliers, so cleaning does not catch them.
    """

    def count_violations(table: str, df: DataFrame) -> DataFrame:
        rows = (
            (
                literal(rule),
                f"count_if({is_violated})",
                percentage(f"count_if({is_violated})", "count(*)"),
                f"min({ROW_ID}) FILTER (WHERE {is_violated})",
            )
            for rule, (required_columns, is_violated) in PLAUSIBILITY_RULES[
                table
            ].items()
            if required_columns <= set(df.columns)
        )
        schema = "rule_name STRING, n_rows BIGINT, pct DOUBLE, first_row_id BIGINT"
        return build_summary(df, schema, rows)

    return union_reports(read_tables(spark, data_dir), count_violations).where(
        "n_rows > 0"
    )


def suggest_repairs(df: DataFrame, rules: Rules) -> DataFrame:
    """Suggest an allowed value for each invalid value, with the error type in ``mistake``.

    The suggestion is null if no allowed value matches or the match is ambiguous.
    """
    map_entries = ", ".join(
        f"{literal(name)}, {literal(sorted(set(rules[name])))}" for name in rules
    )
    values = with_columns(
        invalid_values(df, rules),
        allowed=f"CAST(map({map_entries}) AS MAP<STRING, ARRAY<STRING>>)[column_name]",
        folded="nullif(lower(trim(invalid_value)), '')",
    )
    matches = with_columns(
        values,
        same="filter(allowed, a -> lower(a) = folded)",
        longer="filter(allowed, a -> startswith(lower(a), folded))",
    )
    return matches.selectExpr(
        "column_name",
        "invalid_value",
        "n_rows",
        "CASE 1 WHEN size(same) THEN same[0] WHEN size(longer) THEN longer[0] END AS suggestion",
        "CASE 1 WHEN size(same) THEN 'case_or_spaces' WHEN size(longer) THEN 'cut' END AS mistake",
    )


def category_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for category values that are invalid due to case, padding or truncation."""
    rules = read_category_rules(spark, data_dir)
    tables = read_tables(spark, data_dir)
    return union_reports(tables, lambda table, df: suggest_repairs(df, rules[table]))


def feed_delivery_report(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 600
) -> DataFrame:
    """Count duplicate, undated, early and late messages per feed and UTC arrival date.

    Also reports delay quantiles in seconds, which indicate how long late-arriving data will keep
    changing downstream reports.
    """

    def compute_delays(feed: str, df: DataFrame) -> DataFrame:
        message_id, event_time = _FEED_COLUMNS[feed]
        return df.selectExpr(
            f"{message_id} AS message_id",
            f"{utc_date('received_at')} AS received_on",
            f"(unix_micros(received_at) - unix_micros({event_time})) / 1e6 AS delay",
        )

    group_keys = ["table_name", "received_on"]
    deliveries = union_reports(
        read_tables(spark, data_dir, list(_FEED_COLUMNS)), compute_delays
    )
    messages = aggregate(
        deliveries, [*group_keys, "message_id", "delay"], n_copies="count(*)"
    )
    counts = aggregate(
        messages,
        group_keys,
        n_messages="count(*)",
        n_redelivered="sum(n_copies - 1)",
        n_undated="count_if(delay IS NULL)",
        n_early="count_if(delay < 0)",
        n_late=f"count_if(delay > {late_after_seconds})",
    )
    delays = grouped_quantiles(
        messages, group_keys, "delay", {"median_delay": 0.5, "p99_delay": 0.99}
    )
    return counts.join(delays.drop("n_values"), group_keys, "left")
