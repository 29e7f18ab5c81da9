"""Streaming jobs for the credit change feed. Late-arriving changes correct the affected results."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.times import MICROS_PER_DAY, period_number
from loanloom.operators.frames import aggregate, union_all, with_columns
from loanloom.operators.merge import KeyedTable
from loanloom.operators.ordered import (
    ordered_groups,
    lag_value,
    running_min,
    running_sum,
)
from loanloom.operators.skew import LookupTable
from loanloom.plans.incremental import TARGET
from loanloom.recipe import APPLICANT, APPLICATION_FEED, BUREAU_CHANGES, CREDIT
from loanloom.session import run_concurrently
from loanloom.sources.files import join_path
from loanloom.sources.scratch import materialize, resolve_work_folder
from loanloom.sources.stored_table import (
    CALENDAR_PARTITIONS,
    StoredTable,
    partition_by_day,
    partition_by_hash,
)
from loanloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    append_new_messages,
    read_feed,
    run_stream,
)

CHANGES_TABLE = "changes"
LATEST_CHANGES_TABLE = "last-changes"
APPLICATIONS_TABLE = "applications"


def _upsert_or_retract(
    table: StoredTable, updates: DataFrame, key: str, flag_col: str, batch_id: int
) -> None:
    """Upsert the recomputed rows where ``flag_col`` is true and delete the rest by key."""
    if not table.exists:
        table.append(updates.where(flag_col).drop(flag_col), batch_id)
        return
    updates = materialize(updates)
    affected_partitions = table.partitions_of(updates)
    unchanged_df = table.read(affected_partitions).join(updates, key, "left_anti")
    table.replace(
        affected_partitions,
        updates.where(flag_col).drop(flag_col).unionByName(unchanged_df),
        batch_id,
    )


def _read_adjacent_changes(
    new_changes: DataFrame, history: KeyedTable, latest_table: KeyedTable
) -> DataFrame:
    """Read each credit's stored changes from its earliest new one onward, plus their predecessor.

    The predecessor is returned with a null changed_at. Each stored change references the previous
    one, so the history is read only for late changes, and only for the days their delay covers.
    """
    since_lookup = LookupTable(
        aggregate(new_changes, [CREDIT], since="min(changed_at)"), [CREDIT]
    )
    latest_changes = materialize(
        latest_table.winners(
            since_lookup.attach(latest_table.offers.read(), "change_id", "inner")
        )
    )
    first_day, last_day = (
        period_number(column, MICROS_PER_DAY) for column in ("since", "changed_at")
    )
    days = (
        latest_changes.where("changed_at >= since")
        .selectExpr(
            f"{first_day} AS a", f"least({last_day}, a + {CALENDAR_PARTITIONS}) AS b"
        )
        .distinct()
        .selectExpr("explode(sequence(a, b)) AS day")
        .selectExpr(f"timestamp_micros(day * {MICROS_PER_DAY}) AS changed_at")
    )
    pruned_history = history.offers.read(history.offers.partitions_of(days))
    later_changes = history.winners(
        since_lookup.attach(pruned_history, "change_id").where("changed_at >= since")
    )
    predecessor_expr = (
        "struct(previous_change_id AS change_id, overdue_before AS days_overdue)"
    )
    first_predecessors = aggregate(
        later_changes,
        [CREDIT],
        before=f"min_by({predecessor_expr}, (changed_at, change_id))",
    )
    previous_changes = latest_changes.join(
        first_predecessors, CREDIT, "left"
    ).selectExpr(
        CREDIT, "inline(array(coalesce(before, struct(change_id, days_overdue))))"
    )
    return union_all([later_changes.select(new_changes.columns), previous_changes])


def _link_to_previous_changes(
    new_changes: DataFrame, history: KeyedTable, latest_table: KeyedTable
) -> DataFrame:
    """Link the new changes, and any stored changes that follow them, to their predecessors."""
    changes = (
        new_changes.union(_read_adjacent_changes(new_changes, history, latest_table))
        if latest_table.offers.exists
        else new_changes
    )
    return (
        ordered_groups(
            materialize(changes.distinct()), [CREDIT], ["changed_at", "change_id"]
        )
        .add(
            previous_change_id=lag_value("change_id"),
            overdue_before=lag_value("days_overdue"),
        )
        .rows()
        .where("changed_at IS NOT NULL")
    )


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the changes in which a credit became overdue."""
    folder = resolve_work_folder(spark, work_dir, "alert-stream")

    def open_table(name: str, partitioning: str, key: str, order_by: str) -> KeyedTable:
        return KeyedTable(
            StoredTable(spark, join_path(folder, name), partitioning), [key], order_by
        )

    history = open_table(
        CHANGES_TABLE, partition_by_day("changed_at"), "change_id", "batch DESC"
    )
    alerts = open_table(
        TARGET, partition_by_day("changed_at"), "change_id", "batch DESC"
    )
    latest_table = open_table(
        LATEST_CHANGES_TABLE,
        partition_by_hash(spark, [CREDIT]),
        CREDIT,
        "changed_at DESC, change_id DESC",
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if not history.offers.has_passed(batch_id):
            linked_changes = _link_to_previous_changes(changes, history, latest_table)
            history.upsert(with_columns(linked_changes, batch=f"{batch_id}L"), batch_id)
        linked_changes = history.offers.read_last_increment()
        # The history upsert left one row per change, so alerts need no deduplication shuffle.
        overdue_changes = linked_changes.where("days_overdue > 0")
        run_concurrently(
            spark,
            lambda: alerts.offers.append(
                overdue_changes, batch_id, compact=alerts.winners
            ),
            lambda: latest_table.upsert(
                linked_changes.select(changes.columns).drop(APPLICANT), batch_id
            ),
        )

    change_stream = (
        read_feed(spark, data_dir, BUREAU_CHANGES, pace)
        .where("change_type IN ('I', 'U')")
        .dropna(subset=[CREDIT, "changed_at", "days_overdue"])
        .selectExpr("change_id", CREDIT, APPLICANT, "changed_at", "days_overdue")
    )
    run_stream(change_stream, process_batch, folder, pace)
    return (
        alerts.read()
        .where("coalesce(overdue_before, 0) <= 0")
        .drop("overdue_before", "batch")
    )


def changes_within_a_day(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """For each application, aggregate the applicant's changes in the 24 hours from submission.

    A range join would pair every application of a high-volume applicant with all their changes.
    Instead, both window boundaries are added to the applicant's timeline in descending time order,
    and the result is the difference between the running totals at those boundaries.
    """
    window_micros = MICROS_PER_DAY
    change_counts = aggregate(
        changes,
        [APPLICANT, "changed_at"],
        n="count(*)",
        overdue="count_if(days_overdue > 0)",
    )
    window_bounds = applications.selectExpr(
        "event_id",
        APPLICANT,
        "submitted_at",
        f"stack(2, 1, -unix_micros(submitted_at), -1, -unix_micros(submitted_at) - {window_micros})"
        " AS (sign, countdown)",
    )
    timeline = union_all(
        [
            with_columns(change_counts, countdown="-unix_micros(changed_at)"),
            window_bounds,
        ]
    )
    # Changes have a null event_id, so on ties they sort before a boundary and count in its total.
    running_totals = ordered_groups(
        materialize(timeline), [APPLICANT], ["countdown", "event_id"]
    ).add(
        n_later=running_sum("coalesce(n, 0)"),
        overdue_later=running_sum("coalesce(overdue, 0)"),
        next_change=running_min("changed_at"),
    )
    return aggregate(
        running_totals.rows().where("event_id IS NOT NULL"),
        ["event_id", APPLICANT, "submitted_at"],
        n_changes="sum(sign * n_later)",
        n_overdue="sum(sign * overdue_later)",
        first_changed_at="min(next_change)",
    )


def _with_day(df: DataFrame, timestamp_col: str, *day_offsets: int) -> DataFrame:
    """Add ``day``, the timestamp's UTC day number, emitting one row per day offset."""
    day_expr = period_number(timestamp_col, MICROS_PER_DAY)
    days = ", ".join(f"{day_expr} + {offset}" for offset in day_offsets or [0])
    return df.selectExpr("*", f"explode(array({days})) AS day")


def _read_applicant_days(
    table: StoredTable, timestamp_col: str, id_col: str, applicant_days: DataFrame
) -> DataFrame:
    """Read the rows for the given (applicant, day) pairs, scanning only those days' partitions."""
    key_lookup = LookupTable(
        applicant_days.select(APPLICANT, "day").distinct(), [APPLICANT, "day"]
    )
    day_starts = key_lookup.table.selectExpr(
        f"timestamp_micros(day * {MICROS_PER_DAY}) AS {timestamp_col}"
    )
    pruned_df = _with_day(table.read(table.partitions_of(day_starts)), timestamp_col)
    return key_lookup.attach(pruned_df, spread_by=id_col, how="left_semi").drop("day")


def _get_affected_rows(
    applications: StoredTable, changes: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Return the applications the last micro-batch may affect and the changes that may match them."""
    application_days = union_all(
        [
            _with_day(applications.read_last_increment(), "submitted_at"),
            _with_day(changes.read_last_increment(), "changed_at", -1, 0),
        ]
    )
    change_days = application_days.selectExpr(
        APPLICANT, "explode(array(day, day + 1)) AS day"
    )
    return run_concurrently(
        application_days.sparkSession,
        lambda: _read_applicant_days(
            applications, "submitted_at", "event_id", application_days
        ),
        lambda: _read_applicant_days(changes, "changed_at", "change_id", change_days),
    )


def stream_changes_after_application(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the applications whose credit record changed within a day of submission.

    Both feeds run as one query with one checkpoint, so either side of a match may arrive first.
    """
    folder = resolve_work_folder(spark, work_dir, "match-stream")
    applications = StoredTable(
        spark, join_path(folder, APPLICATIONS_TABLE), partition_by_day("submitted_at")
    )
    changes = StoredTable(
        spark, join_path(folder, CHANGES_TABLE), partition_by_day("changed_at")
    )
    matches = StoredTable(
        spark, join_path(folder, TARGET), partition_by_day("submitted_at")
    )
    application_stream = (
        read_feed(spark, data_dir, APPLICATION_FEED, pace)
        .selectExpr("event_id", APPLICANT, "submitted_at")
        .dropna()
    )
    change_stream = (
        read_feed(spark, data_dir, BUREAU_CHANGES, pace)
        .where("change_type IN ('I', 'U', 'D')")
        .dropna(subset=[APPLICANT, "changed_at"])
        .selectExpr("change_id", APPLICANT, "changed_at", "days_overdue")
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        def append_feed_messages(
            table: StoredTable, id_col: str, *columns: str
        ) -> None:
            feed_messages = messages.where(f"{id_col} IS NOT NULL").selectExpr(
                id_col, *columns
            )
            append_new_messages(table, feed_messages, id_col, batch_id)

        run_concurrently(
            messages.sparkSession,
            lambda: append_feed_messages(applications, *application_stream.columns),
            lambda: append_feed_messages(changes, *change_stream.columns),
        )
        if matches.has_passed(batch_id):
            return
        if matches.exists:
            change_counts = changes_within_a_day(
                *_get_affected_rows(applications, changes)
            )
        else:
            change_counts = changes_within_a_day(applications.read(), changes.read())
        updates = with_columns(change_counts, is_match="n_changes > 0")
        _upsert_or_retract(matches, updates, "event_id", "is_match", batch_id)

    run_stream(
        union_all([application_stream, change_stream]), process_batch, folder, pace
    )
    return matches.read()
