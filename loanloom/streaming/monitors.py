"""Application feed monitors: data quality per ten-minute window and daily outlier cap metrics.

Both reports use mergeable aggregates. Each micro-batch aggregates only its new messages and
merges the results into the stored metrics for their dates, no matter how late they arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.sql import literal
from loanloom.functions.times import MICROS_PER_MINUTE, period_start, utc_date
from loanloom.operators.frames import (
    aggregate,
    lookup_by_slot,
    melt_numbers,
    with_columns,
)
from loanloom.operators.quality import (
    HIGH_MISSING_PCT,
    invalid_conditions,
    missing_conditions,
)
from loanloom.plans.cleaning import load_or_pin_caps
from loanloom.sources.files import join_path
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.stored_table import (
    StoredTable,
    partition_by_day,
    partition_by_period,
)
from loanloom.sources.tables import read_category_rules
from loanloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    append_new_messages,
    open_message_table,
    read_feed,
    run_stream,
)

MESSAGES_TABLE = "messages"
REPORT_TABLE = "report"

WINDOW_MINUTES = 10
# A KLL sketch of this size has a rank error below 0.1% and takes about 100 kB.
_SKETCH_SIZE = 4096


def _run_deduplicated_stream(
    feed: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Run the stream, passing only previously unseen messages to ``process_batch``."""
    seen_messages = open_message_table(
        feed.sparkSession, join_path(folder, MESSAGES_TABLE)
    )

    def process_new_messages(messages: DataFrame, batch_id: int) -> None:
        append_new_messages(seen_messages, messages, "event_id", batch_id)
        process_batch(seen_messages.read_last_increment(), batch_id)

    run_stream(
        feed.where("submitted_at IS NOT NULL"), process_new_messages, folder, pace
    )


def _merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in ("n_events", "n_missing", "n_invalid")
    }
    return aggregate(counts, keys, **sum_exprs)


def _merge_sketches(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        days,
        keys,
        n_values="sum(n_values)",
        n_above_cap="sum(n_above_cap)",
        sketch=f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})",
    )


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count missing and invalid values per ten-minute submission window to detect a failing source."""
    folder = resolve_work_folder(spark, work_dir, "quality-stream")
    feed = read_feed(spark, data_dir, recipe.APPLICATION_FEED, pace)
    missing_exprs = missing_conditions(
        feed, exclude=["event_id", "received_at", "submitted_at"]
    )
    invalid_exprs = invalid_conditions(
        feed, read_category_rules(spark, data_dir)[recipe.TEST]
    )
    report = StoredTable(
        spark, join_path(folder, REPORT_TABLE), partition_by_day("window_start")
    )

    def update_report(messages: DataFrame, batch_id: int) -> None:
        checks = ", ".join(
            f"""struct({literal(name)} AS column_name, count(*) AS n_events,
                       count_if({is_missing}) AS n_missing,
                       count_if({invalid_exprs.get(name, "FALSE")}) AS n_invalid)"""
            for name, is_missing in missing_exprs.items()
        )
        window_start = period_start("submitted_at", WINDOW_MINUTES * MICROS_PER_MINUTE)
        windows = aggregate(
            with_columns(messages, window_start=window_start),
            ["window_start"],
            checks=f"array({checks})",
        )
        counts = windows.selectExpr("window_start", "inline(checks)")
        report.merge(counts, ["window_start", "column_name"], _merge_counts, batch_id)

    _run_deduplicated_stream(feed, update_report, folder, pace)
    return with_columns(
        report.read().where("n_missing > 0 OR n_invalid > 0"),
        is_warning=f"n_invalid > 0 OR 100 * n_missing >= {HIGH_MISSING_PCT} * n_events",
    )


def stream_cap_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count values above the stored cap and estimate the 99th percentile per day and amount column."""
    folder = resolve_work_folder(spark, work_dir, "cap-stream")
    caps = load_or_pin_caps(spark, data_dir, work_dir, folder)
    feed = read_feed(spark, data_dir, recipe.APPLICATION_FEED, pace).selectExpr(
        "event_id", "received_at", "submitted_at", *recipe.CAPPED_AMOUNTS
    )
    group_keys = ["submitted_on", "column_name", "cap"]
    report = StoredTable(
        spark,
        join_path(folder, REPORT_TABLE),
        partition_by_period("unix_date(submitted_on)"),
    )

    def update_report(messages: DataFrame, batch_id: int) -> None:
        amounts = with_columns(
            melt_numbers(messages, recipe.CAPPED_AMOUNTS, keep=["submitted_at"]),
            submitted_on=utc_date("submitted_at"),
            cap=lookup_by_slot(
                [caps.get(name) for name in recipe.CAPPED_AMOUNTS], "DOUBLE"
            ),
        )
        daily_stats = aggregate(
            amounts.where("value IS NOT NULL"),
            group_keys,
            n_values="count(*)",
            n_above_cap="count_if(value > cap)",
            sketch=f"kll_sketch_agg_double(value, {_SKETCH_SIZE})",
        )
        report.merge(daily_stats, group_keys, _merge_sketches, batch_id)

    _run_deduplicated_stream(feed, update_report, folder, pace)
    quantile_expr = (
        f"kll_sketch_get_quantile_double(sketch, {literal(recipe.CAP_QUANTILE)})"
    )
    return with_columns(report.read(), approx_p99=quantile_expr).drop("sketch")
