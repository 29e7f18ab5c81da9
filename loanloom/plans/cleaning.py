"""Cleaning pipelines and individual cleaning rules for the four source tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import as_double_expr, require_columns
from loanloom.functions.sql import literal
from loanloom.operators import cleaning as rules
from loanloom.operators.cleaning import Caps
from loanloom.operators.dedup import count_duplicates, keep_first, keep_first_and_count
from loanloom.operators.frames import build_summary
from loanloom.recipe import APPLICANT, BALANCE, BUREAU, LABEL, TEST, TRAIN
from loanloom.session import run_concurrently
from loanloom.sources.files import DocumentLog, join_path
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.tables import (
    is_write_complete,
    read_table,
    read_tables,
    table_path,
    write_table,
)

logger = logging.getLogger(__name__)

CAPS_TABLE = "amount_caps"
_CAPS_SCHEMA = "column_name STRING, cap DOUBLE, n_values BIGINT, n_above BIGINT"


def fit_amount_caps(train: DataFrame) -> Caps:
    """Fit the caps for all application tables on the raw training data, including duplicates."""
    return rules.fit_caps(train, recipe.CAPPED_AMOUNTS, recipe.CAP_QUANTILE)


def describe_caps(df: DataFrame, caps: Caps) -> DataFrame:
    """Return each column's cap, non-null count (n_values) and count above the cap (n_above)."""

    def build_summary_exprs(name: str) -> list[str]:
        value = as_double_expr(df, name)
        cap = literal(caps[name])
        return [literal(name), cap, f"count({value})", f"count_if({value} > {cap})"]

    return build_summary(df, _CAPS_SCHEMA, map(build_summary_exprs, caps))


def fit_and_save_caps(train: DataFrame, folder: str) -> DataFrame:
    """Fit the caps and save them as a table in ``folder`` for :func:`load_caps`."""
    return write_table(describe_caps(train, fit_amount_caps(train)), folder, CAPS_TABLE)


def load_caps(spark: SparkSession, folder: str) -> Caps:
    """Load the caps that :func:`fit_and_save_caps` wrote to ``folder``."""
    caps_df = spark.read.schema(_CAPS_SCHEMA).parquet(table_path(folder, CAPS_TABLE))
    return {row.column_name: row.cap for row in caps_df.collect()}


def load_or_fit_caps(spark: SparkSession, data_dir: str, work_dir: str | None) -> Caps:
    """Load the caps shared by jobs in ``work_dir``, fitting and saving them first if missing."""
    folder = resolve_work_folder(spark, work_dir, "caps")
    if not is_write_complete(spark, folder, CAPS_TABLE):
        fit_and_save_caps(read_table(spark, data_dir, TRAIN), folder)
    return load_caps(spark, folder)


def load_or_pin_caps(
    spark: SparkSession, data_dir: str, work_dir: str | None, job_dir: str
) -> Caps:
    """Return the shared caps, pinned in ``job_dir`` on first use so refits do not affect them."""
    caps_log = DocumentLog(spark, join_path(job_dir, "caps"))
    if caps_log.latest() is None:
        caps_log.append(load_or_fit_caps(spark, data_dir, work_dir))
    return caps_log.latest()


def fill_gender(applications: DataFrame) -> DataFrame:
    """Fill missing genders with the source system's "not given" code."""
    return rules.fill_category(applications, "code_gender", recipe.UNKNOWN_GENDER)


def flag_unemployed(applications: DataFrame) -> DataFrame:
    """Add flag_unemployed to preserve the sentinel's meaning after it is replaced."""
    return rules.flag_sentinel(
        applications, "days_employed", recipe.UNEMPLOYED_SENTINEL, "flag_unemployed"
    )


def replace_days_employed_sentinel(applications: DataFrame) -> DataFrame:
    """Replace the sentinel with 0 so it is not treated as 1,000 years of employment."""
    return rules.replace_sentinel(
        applications, "days_employed", recipe.UNEMPLOYED_SENTINEL, 0
    )


def coerce_status(balance: DataFrame) -> DataFrame:
    """Replace monthly statuses that do not exactly match a valid code with the unknown code."""
    return rules.coerce_to_domain(
        balance, "status", recipe.STATUS_CODES, recipe.UNKNOWN_STATUS
    )


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Keep each applicant's first row in file order, treating all null IDs as one applicant."""
    return keep_first(applications, [APPLICANT])


def clean_application_values(
    applications: DataFrame, caps: Caps, unfilled: Sequence[str] = ()
) -> DataFrame:
    """Apply the row-level cleaning rules to batch or streaming applications.

    Numeric nulls, including IDs, are filled with 0, except in the label and ``unfilled`` columns.
    """
    recoded = replace_days_employed_sentinel(flag_unemployed(fill_gender(applications)))
    return rules.fill_numeric(
        rules.apply_caps(recoded, caps), exclude=[LABEL, *unfilled]
    )


def clean_applications(applications: DataFrame, caps: Caps) -> DataFrame:
    """Keep each applicant's first row and clean its values."""
    return clean_application_values(deduplicate_applications(applications), caps)


def clean_table(table_name: str, raw_df: DataFrame, caps: Caps) -> DataFrame:
    """Apply the table-specific cleaning rules to one of the four source tables."""
    if table_name in recipe.APPLICATION_TABLES:
        return clean_applications(raw_df, caps)
    return {BUREAU: rules.fill_all, BALANCE: coerce_status}[table_name](raw_df)


def clean_tables(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the source tables with one set of caps, fitted only on the training table."""
    caps = fit_amount_caps(raw_tables[TRAIN])
    return {name: clean_table(name, df, caps) for name, df in raw_tables.items()}


def warn_of_duplicates(table: str, n_dropped: int) -> None:
    """Log a warning if deduplication dropped any rows."""
    if n_dropped:
        logger.warning(
            "%s: dropped %d rows that repeat an earlier applicant", table, n_dropped
        )


def fit_and_clean(
    table_name: str, applications: DataFrame, train: DataFrame
) -> tuple[DataFrame, Caps]:
    """Clean an application table with caps fitted on ``train``, warning about dropped duplicates.

    The caps are returned with the result so they can be reused for other tables.
    """
    require_columns(applications, [APPLICANT])
    caps, duplicate_counts = run_concurrently(
        train.sparkSession,
        lambda: fit_amount_caps(train),
        lambda: count_duplicates(applications, [APPLICANT]).first(),
    )
    warn_of_duplicates(table_name, duplicate_counts.n_dropped)
    return clean_applications(applications, caps), caps


def clean_application_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the labelled applications and deduplicate them by applicant.

    If ``work_dir`` is given, the caps are saved there for jobs that clean later applications.
    """
    train = read_table(spark, data_dir, TRAIN)
    cleaned, caps = fit_and_clean(TRAIN, train, train)
    if work_dir:
        write_table(
            describe_caps(train, caps),
            resolve_work_folder(spark, work_dir, "caps"),
            CAPS_TABLE,
        )
    return cleaned


def clean_application_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the unlabelled applications using the training caps to avoid data leakage."""
    train, test = read_tables(spark, data_dir, [TRAIN, TEST]).values()
    cleaned, _ = fit_and_clean(TEST, test, train)
    return cleaned


def clean_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all missing values in the credit records with zero, including in string columns."""
    return rules.fill_all(read_table(spark, data_dir, BUREAU))


def clean_bureau_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid codes in the monthly statuses with the unknown code."""
    return coerce_status(read_table(spark, data_dir, BALANCE))


def fit_quantile_caps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the exact amount caps on the training table and store them for later cleaning runs."""
    return fit_and_save_caps(
        read_table(spark, data_dir, TRAIN), resolve_work_folder(spark, work_dir, "caps")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first status row per credit and month, with a count of the dropped duplicates."""
    return keep_first_and_count(
        read_table(spark, data_dir, BALANCE), recipe.PRIMARY_KEYS[BALANCE]
    )
