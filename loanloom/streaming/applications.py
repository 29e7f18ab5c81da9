"""Streaming jobs that clean, enrich and score new applications with exactly-once output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import content_checksum
from loanloom.models.scoring import load_or_train_model
from loanloom.operators.frames import union_all
from loanloom.operators.merge import insert_if_absent
from loanloom.operators.skew import build_filtered_lookup
from loanloom.plans.applicants import (
    aggregate_credits_by_applicant,
    fill_missing_credit_totals,
)
from loanloom.plans.cleaning import clean_application_values, load_or_pin_caps
from loanloom.plans.history import deduplicate_credits
from loanloom.plans.incremental import TARGET
from loanloom.recipe import APPLICANT, APPLICATION_FEED, BUREAU, TEST, TRAIN
from loanloom.sources.files import join_path
from loanloom.sources.inbox import list_files
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.tables import (
    is_write_complete,
    read_table,
    read_tables,
    table_path,
    write_table,
)
from loanloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    open_message_table,
    read_feed,
    run_stream,
)

_MESSAGE_COLUMNS = ("event_id", "received_at", APPLICANT)


def _run_deduplicated_append(
    stream: DataFrame,
    folder: str,
    pace: Pace,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    table = open_message_table(stream.sparkSession, join_path(folder, TARGET))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        deduplicated_df = messages.distinct()
        insert_if_absent(
            table,
            enrich(deduplicated_df) if enrich else deduplicated_df,
            "event_id",
            batch_id,
        )

    run_stream(stream, process_batch, folder, pace)
    return table.read()


def stream_clean_applications(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean new applications using the training caps, which persist across restarts."""
    folder = resolve_work_folder(spark, work_dir, "clean-stream")
    caps = load_or_pin_caps(spark, data_dir, work_dir, folder)
    feed = read_feed(spark, data_dir, APPLICATION_FEED, pace)
    return _run_deduplicated_append(clean_application_values(feed, caps), folder, pace)


def stream_default_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score new applications with the model in ``work_dir``, training one first if none exists."""
    folder = resolve_work_folder(spark, work_dir, "score-stream")
    model = load_or_train_model(spark, data_dir, work_dir)
    scores = model.score(read_feed(spark, data_dir, APPLICATION_FEED, pace))
    stored_scores = _run_deduplicated_append(
        scores.selectExpr(*_MESSAGE_COLUMNS, "probability"), folder, pace
    )
    return stored_scores.drop("received_at")


def _load_or_build_applicant_profiles(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Load one profile row per applicant, rebuilding only when the static tables' files change."""
    static_tables = [TRAIN, TEST, BUREAU]
    files = list_files(spark, *(table_path(data_dir, table) for table in static_tables))
    table_name = f"records_{files.selectExpr(content_checksum(files)).first()[0]:x}"
    if is_write_complete(spark, folder, table_name):
        return read_table(spark, folder, table_name)
    train, test, bureau = read_tables(spark, data_dir, static_tables).values()
    known_applicants = union_all(
        df.selectExpr(APPLICANT, "TRUE AS is_known") for df in (train, test)
    )
    credit_totals = aggregate_credits_by_applicant(deduplicate_credits(bureau)).drop(
        "total_granted"
    )
    return write_table(
        known_applicants.dropna().distinct().join(credit_totals, APPLICANT, "full"),
        folder,
        table_name,
    )


def stream_bureau_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich new applications with the applicant's credit totals and a returning-applicant flag.

    Each micro-batch shuffles only the profiles of the applicants it contains.
    """
    folder = resolve_work_folder(spark, work_dir, "lookup-stream")
    profiles = _load_or_build_applicant_profiles(spark, data_dir, folder)

    def enrich(messages: DataFrame) -> DataFrame:
        enriched_df = build_filtered_lookup(messages, profiles, [APPLICANT]).attach(
            messages, spread_by="event_id"
        )
        return fill_missing_credit_totals(enriched_df).fillna({"is_known": False})

    feed = read_feed(spark, data_dir, APPLICATION_FEED, pace).selectExpr(
        *_MESSAGE_COLUMNS
    )
    return _run_deduplicated_append(feed, folder, pace, enrich).drop("received_at")
