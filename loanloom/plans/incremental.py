"""Incremental loads that update stored tables from the feeds without a full reload.

Each job stores its tables in ``work_dir``. A rerun with the same directory ingests only new feed
files and produces the same table as a single run over all files.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID, data_columns
from loanloom.functions.sql import matching_labels, identifier_list, quoted
from loanloom.operators.dedup import keep_first
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.merge import KeyedTable, insert_if_absent
from loanloom.operators.ordered import (
    OrderedGroups,
    lead_value,
    ordered_groups,
    lag_value,
    running_sum,
)
from loanloom.plans.applicants import get_applicants_with_id
from loanloom.plans.cleaning import (
    clean_application_values,
    coerce_status,
    load_or_pin_caps,
)
from loanloom.plans.history import deduplicate_credits, deduplicate_monthly_statuses
from loanloom.recipe import APPLICANT, BALANCE, BUREAU, CREDIT, MONTH, TEST
from loanloom.sources.files import join_path
from loanloom.sources.inbox import read_new_increments
from loanloom.sources.scratch import materialize, resolve_work_folder
from loanloom.sources.stored_table import (
    StoredTable,
    partition_by_hash,
    partition_by_period,
)
from loanloom.sources.tables import read_table, read_tables, table_path, write_table

TARGET = "target"
QUARANTINE = "quarantine"
VERSIONS_TABLE = "bureau_versions"

TRACKED_COLUMNS = ("credit_active", "days_overdue", "amt_debt")

_CHANGE_ORDER = ("changed_at", "change_id")
_IS_VALID_CHANGE = f"{CREDIT} IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('I', 'U', 'D')"
_IS_VALID_UPDATE = (
    f"{CREDIT} IS NOT NULL AND {MONTH} IS NOT NULL AND reported_at IS NOT NULL"
)


def _read_increments(
    spark: SparkSession, data_dir: str, feed: str, folder: str, n_increments: int
) -> Iterator[tuple[int, DataFrame]]:
    progress_dir = join_path(folder, "progress")
    return read_new_increments(
        spark, table_path(data_dir, feed), progress_dir, n_increments
    )


def application_incremental_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_increments: int = 3,
) -> DataFrame:
    """Add new applicants from the feed to the cleaned unlabelled applications.

    All increments are cleaned with the training caps pinned on the first load. Each applicant's
    earliest application is kept, even if its file arrives out of order.
    """
    folder = resolve_work_folder(spark, work_dir, "applications")
    caps = load_or_pin_caps(spark, data_dir, work_dir, folder)
    stored = StoredTable(
        spark, join_path(folder, TARGET), partition_by_hash(spark, [APPLICANT])
    )
    table = KeyedTable(stored, [APPLICANT], "received_at NULLS FIRST, event_id")

    def clean_batch(applications: DataFrame) -> DataFrame:
        base_columns = [
            APPLICANT,
            "received_at",
            "event_id",
            "code_gender",
            "days_employed",
        ]
        projected = applications.selectExpr(*base_columns, *recipe.CAPPED_AMOUNTS)
        return clean_application_values(
            projected, caps, unfilled=["event_id"]
        ).selectExpr(*base_columns, "flag_unemployed", *recipe.CAPPED_AMOUNTS)

    snapshot = get_applicants_with_id(read_table(spark, data_dir, TEST))
    stored.append(
        clean_batch(
            with_columns(
                snapshot, received_at="timestamp(NULL)", event_id="bigint(NULL)"
            )
        )
    )
    increments = _read_increments(
        spark, data_dir, recipe.APPLICATION_FEED, folder, n_increments
    )
    for position, messages in increments:
        table.upsert(clean_batch(messages.dropna(subset=APPLICANT)), position)
    return table.read().drop("received_at")


def _snapshot_to_inserts(bureau: DataFrame) -> DataFrame:
    """Convert the credit snapshot to insert events that precede every change in the feed."""
    return with_columns(
        deduplicate_credits(bureau).drop(ROW_ID),
        change_id="bigint(NULL)",
        changed_at="timestamp(NULL)",
        change_type="'I'",
    )


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(_IS_VALID_CHANGE).drop("received_at")


def bureau_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_increments: int = 2,
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored credits, keeping the latest change.

    Deleted credits are retained as tombstones so that a late-arriving older update cannot restore
    them. Invalid changes are quarantined.
    """
    folder = resolve_work_folder(spark, work_dir, "credits")
    stored = StoredTable(
        spark, join_path(folder, TARGET), partition_by_hash(spark, [CREDIT])
    )
    table = KeyedTable(stored, [CREDIT], "changed_at DESC NULLS LAST, change_id DESC")
    quarantine = StoredTable(spark, join_path(folder, QUARANTINE))
    stored.append(_snapshot_to_inserts(read_table(spark, data_dir, BUREAU)))
    increments = _read_increments(
        spark, data_dir, recipe.BUREAU_CHANGES, folder, n_increments
    )
    for position, changes in increments:
        _quarantine_invalid_messages(
            quarantine, changes, _IS_VALID_CHANGE, "change_id", position
        )
        table.upsert(
            _filter_valid_changes(changes).select(stored.read([]).columns), position
        )
    return table.read().where("change_type <> 'D'").drop("changed_at", "change_type")


def _quarantine_invalid_messages(
    quarantine: StoredTable,
    messages: DataFrame,
    is_valid: str,
    id_column: str,
    position: int,
) -> None:
    invalid = messages.where(f"({is_valid}) IS NOT TRUE").distinct()
    insert_if_absent(quarantine, invalid, id_column, position)


def detect_state_changes(
    bureau: DataFrame, changes: DataFrame, state_expr: str
) -> OrderedGroups:
    """Return the events that change the value of ``state_expr``, per credit and in event order.

    Each event has ``changed_at`` (null for the initial snapshot), ``state`` and ``state_before``.
    The state is null while a credit does not exist.
    """
    event_columns = (
        CREDIT,
        *_CHANGE_ORDER,
        f"IF(change_type = 'D', NULL, {state_expr}) AS state",
    )
    snapshot = _snapshot_to_inserts(bureau).selectExpr(*event_columns)
    events = snapshot.union(
        _filter_valid_changes(changes).selectExpr(*event_columns).distinct()
    )
    return (
        ordered_groups(materialize(events), [CREDIT], _CHANGE_ORDER)
        .add(state_before=lag_value("state"))
        .where("NOT state <=> state_before")
    )


def bureau_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each credit's tracked columns, with validity periods.

    A late-arriving change can split any earlier version, so the history is rebuilt from the
    snapshot and all changes, overwriting the previous table. Duplicate messages create no versions.
    """
    bureau, feed = read_tables(
        spark, data_dir, [BUREAU, recipe.BUREAU_CHANGES]
    ).values()
    versions = (
        detect_state_changes(
            bureau, feed, f"struct({identifier_list(TRACKED_COLUMNS)})"
        )
        .add(
            version_no=running_sum("int(state IS NOT NULL)"),
            valid_to=lead_value("changed_at"),
        )
        .rows()
        .where("state IS NOT NULL")
        .selectExpr(
            CREDIT,
            "version_no",
            "state.*",
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
    return write_table(
        versions, resolve_work_folder(spark, work_dir, "versions"), VERSIONS_TABLE
    )


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed in ``new``, with the changed column names."""
    columns = data_columns(old, exclude=[key])
    joined = old.selectExpr(key, f"struct({identifier_list(columns)}) AS old").join(
        new.selectExpr(key, f"struct({identifier_list(columns)}) AS new"), key, "full"
    )
    diff_exprs = {
        name: f"NOT old.{quoted(name)} <=> new.{quoted(name)}" for name in columns
    }
    differences = with_columns(
        joined.where("NOT old <=> new"),
        difference="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
        " ELSE 'changed' END",
        names=f"IF(old IS NULL OR new IS NULL, NULL, {matching_labels(diff_exprs)})",
    )
    return differences.selectExpr(
        key,
        "difference",
        "array_join(names, ',') AS changed_columns",
        "bigint(array_size(names)) AS n_changed",
    )


def bureau_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits that applying the change feed would add, remove or change."""
    bureau, feed = read_tables(
        spark, data_dir, [BUREAU, recipe.BUREAU_CHANGES]
    ).values()
    latest_changes = keep_first(
        _filter_valid_changes(feed), [CREDIT], "changed_at DESC, change_id DESC"
    )
    # Skip credits with no change events, as they are identical in both snapshots.
    old = deduplicate_credits(bureau).join(latest_changes, CREDIT, "left_semi")
    return compare_snapshots(old, latest_changes.where("change_type <> 'D'"), CREDIT)


def open_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the status table in ``folder``, keyed by credit and month and partitioned by month."""
    stored = StoredTable(spark, join_path(folder, TARGET), partition_by_period(MONTH))
    return KeyedTable(
        stored, [CREDIT, MONTH], "reported_at DESC NULLS LAST, update_id DESC"
    )


def merge_status_updates(
    table: KeyedTable, quarantine: StoredTable, updates: DataFrame, position: int
) -> None:
    """Upsert the latest status per credit and month; quarantine rows missing a key or timestamp."""
    _quarantine_invalid_messages(
        quarantine, updates, _IS_VALID_UPDATE, "update_id", position
    )
    valid = coerce_status(updates.where(_IS_VALID_UPDATE))
    table.upsert(
        valid.selectExpr(CREDIT, MONTH, "status", "reported_at", "update_id"), position
    )


def balance_month_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge new and corrected statuses into the stored history, writing only the updates.

    Returns row counts per month and status, including how many rows the feed inserted or changed.
    """
    folder = resolve_work_folder(spark, work_dir, "statuses")
    table = open_status_table(spark, folder)
    quarantine = StoredTable(spark, join_path(folder, QUARANTINE))
    snapshot = deduplicate_monthly_statuses(read_table(spark, data_dir, BALANCE)).drop(
        "band"
    )
    table.offers.append(
        with_columns(snapshot, reported_at="timestamp(NULL)", update_id="bigint(NULL)")
    )
    for position, updates in _read_increments(
        spark, data_dir, recipe.BALANCE_UPDATES, folder, 1
    ):
        merge_status_updates(table, quarantine, updates, position)

    baseline = table.offers.read_version(0).selectExpr(
        CREDIT, MONTH, "status AS exported_status"
    )
    latest_updates = table.winners(table.offers.read().where("update_id IS NOT NULL"))
    merged = with_columns(
        baseline.join(latest_updates, [CREDIT, MONTH], "full"),
        status="coalesce(status, exported_status)",
    )
    return aggregate(
        merged,
        [MONTH, "status"],
        n_rows="count(*)",
        n_inserted="count_if(exported_status IS NULL)",
        n_changed="count_if(exported_status <> status)",
    )
