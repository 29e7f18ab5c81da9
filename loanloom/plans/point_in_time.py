"""Point-in-time credit reports, reconstructed from the bureau snapshot and its change log.

Each change is converted to signed deltas: -1 for the credit's old state and +1 for its new state.
Metrics at any time are running sums of those deltas, which avoids a range join on record versions.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import literal
from loanloom.functions.times import utc_date
from loanloom.operators.frames import aggregate, union_all, with_columns
from loanloom.operators.ordered import lead_value, ordered_groups, running_sum
from loanloom.plans.incremental import detect_state_changes
from loanloom.recipe import APPLICANT, APPLICATION_FEED, BUREAU, BUREAU_CHANGES
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_tables

# Metric name -> SQL predicate selecting the credits to count
_METRIC_CONDITIONS = {
    "n_credits": "TRUE",
    "n_active": "credit_active = 'Active'",
    "n_overdue": "days_overdue > 0",
}


def _compute_metric_deltas(
    bureau: DataFrame, changes: DataFrame, group_col: str, time_expr: str
) -> DataFrame:
    """Sum metric deltas by ``group_col`` and ``time_expr``, which is null for snapshot rows."""
    flags = ", ".join(
        f"IF({condition}, 1, 0) AS {name}"
        for name, condition in _METRIC_CONDITIONS.items()
    )
    transitions = detect_state_changes(
        bureau, changes, f"struct({group_col}, {flags})"
    ).rows()
    signed_states = transitions.selectExpr(
        f"{time_expr} AS moment",
        "stack(2, 1, state, -1, state_before) AS (sign, credit)",
    )
    return aggregate(
        signed_states.where("credit IS NOT NULL").selectExpr(
            "moment", "sign", "credit.*"
        ),
        [group_col, "moment"],
        **{name: f"sum(sign * {name})" for name in _METRIC_CONDITIONS},
    )


def _with_running_totals(
    timeline: DataFrame, group_col: str, order_by: list[str], **extra_cols
) -> DataFrame:
    totals = {name: running_sum(f"coalesce({name}, 0)") for name in _METRIC_CONDITIONS}
    return (
        ordered_groups(timeline, [group_col], order_by)
        .add(**totals, **extra_cols)
        .rows()
    )


def credit_record_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new application with its applicant's credit counts as of submission time.

    Later changes are excluded to prevent data leakage in training; changes at the exact submission
    time are included. Counts are zero for applications with a null applicant ID, and null for
    those with an applicant ID but no submission time.
    """
    tables = read_tables(spark, data_dir, [BUREAU, BUREAU_CHANGES, APPLICATION_FEED])
    bureau, changes, feed = tables.values()
    submissions = feed.selectExpr("event_id", APPLICANT, "submitted_at AS moment")
    deltas = _compute_metric_deltas(bureau, changes, APPLICANT, "changed_at").dropna(
        subset=APPLICANT
    )
    timeline = materialize(union_all([submissions.distinct(), deltas]))
    totals = _with_running_totals(timeline, APPLICANT, ["moment", "event_id"])
    has_metrics = f"moment IS NOT NULL OR {APPLICANT} IS NULL"
    metrics = with_columns(
        totals,
        **{name: f"IF({has_metrics}, {name}, NULL)" for name in _METRIC_CONDITIONS},
    )
    return metrics.where("event_id IS NOT NULL").withColumnRenamed(
        "moment", "submitted_at"
    )


def daily_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and overdue credits per credit type at the end of each UTC day.

    The date range spans the first to the last day on which any credit's metrics changed. Rows
    with a null ``day`` hold the counts from the initial snapshot.
    """
    bureau, changes = read_tables(spark, data_dir, [BUREAU, BUREAU_CHANGES]).values()
    epoch_day = f"unix_date({utc_date('changed_at')})"
    deltas = _compute_metric_deltas(bureau, changes, "credit_type", epoch_day)
    # Add a baseline row for every credit type, even those absent from the initial snapshot.
    padded = union_all([deltas, deltas.select("credit_type")])
    sums = {name: f"sum({name})" for name in _METRIC_CONDITIONS}
    timeline = materialize(aggregate(padded, ["credit_type", "moment"], **sums))
    start_day, end_day_exclusive = map(
        literal, timeline.selectExpr("min(moment)", "max(moment) + 1").first()
    )
    totals = _with_running_totals(
        timeline, "credit_type", ["moment"], next=lead_value("moment")
    )
    valid_days = f"sequence(coalesce(moment, {start_day} - 1), coalesce(next, {end_day_exclusive}) - 1)"
    return totals.selectExpr("*", f"explode_outer({valid_days}) AS number").selectExpr(
        "credit_type",
        f"date_from_unix_date(IF(number < {start_day}, NULL, number)) AS day",
        *_METRIC_CONDITIONS,
    )
