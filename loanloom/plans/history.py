"""Repayment behaviour derived from the monthly statuses of prior credits.

Every job starts from :func:`deduplicate_monthly_statuses`. Its partial aggregation leaves at most
one row per credit and calendar month, so per-credit window partitions stay small even for hot keys.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import literal
from loanloom.operators.dedup import keep_first
from loanloom.operators.frames import aggregate, constant_table, with_columns
from loanloom.recipe import (
    APPLICANT,
    BALANCE,
    BUREAU,
    CREDIT,
    MONTH,
    STATUS_CODES,
    UNKNOWN_STATUS,
)
from loanloom.sources.tables import read_table, read_tables

IN_ARREARS = "band >= 1"
_CREDIT_MONTH_WINDOW = f"PARTITION BY {CREDIT} ORDER BY {MONTH}"

# Sorted so that the index of each days-past-due status equals its band.
_STATUSES = sorted(STATUS_CODES)
_N_BANDS = sum(status.isdigit() for status in _STATUSES)


def deduplicate_monthly_statuses(balance: DataFrame) -> DataFrame:
    """Keep the first record per credit and month, with a cleaned ``status`` and its ``band``.

    ``band`` is null for non-numeric statuses. Statuses are encoded as integers during aggregation
    so that Spark uses a hash aggregate instead of a sort aggregate.
    """
    cases = " ".join(
        f"WHEN {literal(status)} THEN {i}" for i, status in enumerate(_STATUSES)
    )
    code = f"CASE string(status) {cases} ELSE {_STATUSES.index(UNKNOWN_STATUS)} END"
    valid = balance.where(f"{CREDIT} IS NOT NULL AND {MONTH} IS NOT NULL")
    return aggregate(
        valid, [CREDIT, MONTH], code=f"min_by({code}, {ROW_ID})"
    ).selectExpr(
        CREDIT,
        MONTH,
        f"{literal(_STATUSES)}[code] AS status",
        f"IF(code < {_N_BANDS}, bigint(code), NULL) AS band",
    )


def deduplicate_credits(bureau: DataFrame) -> DataFrame:
    """Keep the first record for each non-null credit id."""
    return keep_first(bureau.where(f"{CREDIT} IS NOT NULL"), [CREDIT])


def summarise_credits(monthly_statuses: DataFrame) -> DataFrame:
    """Aggregate :func:`deduplicate_monthly_statuses` output into repayment metrics per credit."""
    return aggregate(
        monthly_statuses,
        [CREDIT],
        n_months="count(*)",
        first_month=f"min({MONTH})",
        last_month=f"max({MONTH})",
        latest_status=f"chr(max_by(ascii(status), {MONTH}))",
        n_arrears=f"count_if({IN_ARREARS})",
        n_unknown=f"count_if(status = '{UNKNOWN_STATUS}')",
        worst_status="max(band)",
        last_arrears_month=f"max({MONTH}) FILTER (WHERE {IN_ARREARS})",
    )


def _read_monthly_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_monthly_statuses(read_table(spark, data_dir, BALANCE))


def _with_next_report(monthly_statuses: DataFrame) -> DataFrame:
    """Add next_month, the credit's next reported month, and next_status if there is no gap."""
    next_month = f"lead({MONTH}) OVER ({_CREDIT_MONTH_WINDOW})"
    return with_columns(
        monthly_statuses,
        next_month=next_month,
        next_status=f"IF({next_month} - 1 = {MONTH}, lead(status) OVER ({_CREDIT_MONTH_WINDOW}), NULL)",
    )


def credit_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly statuses into one row per credit."""
    return summarise_credits(_read_monthly_statuses(spark, data_dir))


def balance_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each credit's history."""
    return (
        _with_next_report(_read_monthly_statuses(spark, data_dir))
        .where(f"next_month - 1 > {MONTH}")
        .selectExpr(
            CREDIT,
            f"{MONTH} + 1 AS gap_start",
            "next_month - 1 AS gap_end",
            f"next_month - 1 - {MONTH} AS n_months",
        )
    )


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive arrears months with its length, worst status and outcome."""
    arrears = _with_next_report(_read_monthly_statuses(spark, data_dir)).where(
        IN_ARREARS
    )
    # Gaps and islands: month minus row number is constant within a run, so it identifies the run.
    runs = with_columns(
        arrears, run=f"{MONTH} - row_number() OVER ({_CREDIT_MONTH_WINDOW})"
    )
    return aggregate(
        runs,
        [CREDIT, "run"],
        start_month=f"min({MONTH})",
        end_month=f"max({MONTH})",
        n_months="count(*)",
        worst_status="max(band)",
        outcome=f"""CASE max_by(next_status, {MONTH})
            WHEN '0' THEN 'cured' WHEN 'C' THEN 'closed' WHEN 'X' THEN 'unknown' ELSE 'unreported'
        END""",
    ).drop("run")


def rolling_arrears(
    spark: SparkSession, data_dir: str, n_months: int = 12
) -> DataFrame:
    """Compute arrears metrics per credit and month over a trailing window, without look-ahead."""
    trailing = f"OVER ({_CREDIT_MONTH_WINDOW} RANGE BETWEEN {n_months - 1} PRECEDING AND CURRENT ROW)"
    return _read_monthly_statuses(spark, data_dir).selectExpr(
        CREDIT,
        MONTH,
        "status",
        f"count(*) {trailing} AS n_reported",
        f"count_if({IN_ARREARS}) {trailing} AS n_arrears",
        f"max(band) {trailing} AS worst_status",
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month status transition counts and roll rates."""
    transitions = (
        _with_next_report(_read_monthly_statuses(spark, data_dir))
        .where("next_status IS NOT NULL")
        .selectExpr(CREDIT, "status AS from_status", "next_status AS to_status")
    )
    # The rows are still partitioned by credit, so counting per credit first needs no shuffle.
    per_credit = aggregate(
        transitions, [CREDIT, "from_status", "to_status"], n="count(*)"
    )
    totals = aggregate(
        per_credit, ["from_status", "to_status"], n_moves="sum(n)", n_credits="count(*)"
    )
    return with_columns(
        totals, roll_rate="n_moves / sum(n_moves) OVER (PARTITION BY from_status)"
    )


def status_projection(
    spark: SparkSession, data_dir: str, months_ahead: int = 24
) -> DataFrame:
    """Project the number of credits per status for future months, assuming constant roll rates.

    Spark reduces the history to an 8x8 transition matrix, which the driver applies once per
    projected month. A status with no observed outgoing transitions is treated as absorbing.
    """
    reports = with_columns(
        _with_next_report(_read_monthly_statuses(spark, data_dir)),
        is_latest="next_month IS NULL",
    )
    status_counts = np.zeros(len(_STATUSES))
    transitions = np.zeros((len(_STATUSES), len(_STATUSES)))
    for row in aggregate(
        reports, ["status", "next_status", "is_latest"], n="count(*)"
    ).collect():
        if row.is_latest:
            status_counts[_STATUSES.index(row.status)] = row.n
        elif row.next_status is not None:
            transitions[
                _STATUSES.index(row.status), _STATUSES.index(row.next_status)
            ] = row.n
    transitions += np.diag(transitions.sum(axis=1) == 0)
    rates = transitions / transitions.sum(axis=1, keepdims=True)
    projection = (
        (month, status, float(expected))
        for month in range(months_ahead + 1)
        for status, expected in zip(
            _STATUSES, status_counts @ np.linalg.matrix_power(rates, month)
        )
    )
    schema = "months_ahead BIGINT, status STRING, expected_credits DOUBLE"
    return constant_table(spark, schema, projection)


def credit_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits whose ``credit_active`` value contradicts their latest known monthly status."""
    tables = read_tables(spark, data_dir, [BUREAU, BALANCE])
    known = deduplicate_monthly_statuses(tables[BALANCE]).where(
        f"status <> '{UNKNOWN_STATUS}'"
    )
    conflict = """CASE
        WHEN credit_active = 'Closed' AND latest_status <> 'C' THEN 'closed_but_running'
        WHEN credit_active = 'Active' AND latest_status = 'C' THEN 'active_but_closed'
    END"""
    credits = deduplicate_credits(tables[BUREAU]).join(summarise_credits(known), CREDIT)
    return (
        with_columns(credits, conflict=conflict)
        .where("conflict IS NOT NULL")
        .selectExpr(
            CREDIT, APPLICANT, "last_month AS latest_month", "latest_status", "conflict"
        )
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of credits that have ever been in arrears, by credit type and age."""
    tables = read_tables(spark, data_dir, [BUREAU, BALANCE])
    cumulative = f"OVER ({_CREDIT_MONTH_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    history_by_age = deduplicate_monthly_statuses(tables[BALANCE]).selectExpr(
        CREDIT,
        f"{MONTH} - min({MONTH}) {cumulative} AS age_months",
        f"max({IN_ARREARS}) {cumulative} AS ever_late",
    )
    curves = aggregate(
        history_by_age.join(deduplicate_credits(tables[BUREAU]), CREDIT),
        ["credit_type", "age_months"],
        n_credits="count(*)",
        n_ever_late="count_if(ever_late)",
    )
    return with_columns(curves, ever_late_rate="n_ever_late / n_credits")
