"""Key quality reports: duplicates, conflicts, constraint violations, hot keys and overlap."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import literal
from loanloom.operators.components import connected_components
from loanloom.operators.dedup import find_conflicting_duplicates, count_exact_duplicates
from loanloom.operators.frames import aggregate, union_reports, union_all, with_columns
from loanloom.operators.keys import check_foreign_key, check_primary_key
from loanloom.operators.skew import LookupTable, find_frequent_keys
from loanloom.recipe import APPLICANT, BUREAU, CREDIT, LABEL, PRIMARY_KEYS, TEST, TRAIN
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_tables

_MONITORED_KEY_COLUMNS = {
    BUREAU: APPLICANT,
    recipe.BALANCE: CREDIT,
    recipe.BUREAU_CHANGES: CREDIT,
    recipe.BALANCE_UPDATES: CREDIT,
}


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows deduplication would drop per table, and how many are exact duplicates."""
    tables = read_tables(spark, data_dir)
    return union_reports(
        tables, lambda name, df: count_exact_duplicates(df, PRIMARY_KEYS[name])
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where keeping the first row loses data."""
    tables = read_tables(spark, data_dir, [TRAIN, TEST, BUREAU])
    return union_reports(
        tables, lambda name, df: find_conflicting_duplicates(df, *PRIMARY_KEYS[name])
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source table's primary key is unique and non-null."""
    tables = read_tables(spark, data_dir)
    return union_reports(
        tables, lambda name, df: check_primary_key(df, PRIMARY_KEYS[name])
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credits without a training application and monthly statuses without a credit."""
    tables = read_tables(spark, data_dir, [TRAIN, BUREAU, recipe.BALANCE])
    return union_all(
        check_foreign_key(tables[child], tables[parent], [key]).selectExpr(
            f"{literal(child)} AS child_table",
            f"{literal(parent)} AS parent_table",
            "*",
        )
        for child, parent, key in recipe.FOREIGN_KEYS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys, such as placeholder ids, by row share in the credit tables and their feeds."""
    hot_keys = union_reports(
        read_tables(spark, data_dir, list(_MONITORED_KEY_COLUMNS)),
        lambda name, df: find_frequent_keys(
            df, _MONITORED_KEY_COLUMNS[name], min_share
        ),
    )
    return hot_keys.withColumnRenamed("n_rows", "approx_rows")


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants in both train and test, which per-table deduplication cannot detect."""
    tables = read_tables(spark, data_dir, recipe.APPLICATION_TABLES)
    first_row_id = f"min({ROW_ID})"
    train = aggregate(
        tables[TRAIN],
        [APPLICANT],
        train_rows="count(*)",
        train_row_id=first_row_id,
        target=f"min_by({LABEL}, {ROW_ID})",
    )
    test = aggregate(
        tables[TEST], [APPLICANT], test_rows="count(*)", test_row_id=first_row_id
    )
    return train.join(test, APPLICANT).selectExpr(
        APPLICANT, "train_rows", "test_rows", "train_row_id", "test_row_id", LABEL
    )


def _build_shared_credit_edges(bureau: DataFrame) -> DataFrame:
    """Link each holder of a shared credit to its minimum applicant id, avoiding all-pairs edges."""
    id_pairs = bureau.select(CREDIT, APPLICANT).dropna()
    id_ranges = aggregate(
        id_pairs, [CREDIT], lowest=f"min({APPLICANT})", highest=f"max({APPLICANT})"
    )
    shared = LookupTable(id_ranges.where("lowest < highest").drop("highest"), [CREDIT])
    return shared.attach(id_pairs, spread_by=APPLICANT, how="inner").select(
        APPLICANT, "lowest"
    )


def linked_applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applicants connected by shared credits and flag groups that span train and test.

    Flagged groups leak information from the training table into the test table.
    """
    tables = read_tables(spark, data_dir, [TRAIN, TEST, BUREAU])
    applicant_sources = union_all(
        df.selectExpr(APPLICANT, f"{literal(name)} AS seen_in")
        for name, df in tables.items()
    )
    holders = aggregate(
        applicant_sources.dropna(),
        [APPLICANT],
        is_holder=f"any(seen_in = '{BUREAU}')",
        in_train=f"any(seen_in = '{TRAIN}')",
        in_test=f"any(seen_in = '{TEST}')",
    ).where("is_holder")
    components = connected_components(_build_shared_credit_edges(tables[BUREAU])).toDF(
        APPLICANT, "group_id"
    )
    members = materialize(holders.join(components, APPLICANT, "left"))
    groups = aggregate(
        members.where("group_id IS NOT NULL"),
        ["group_id"],
        n_members="count(*)",
        spans="any(in_train) AND any(in_test)",
    )
    members = with_columns(members, group_id=f"coalesce(group_id, {APPLICANT})")
    enriched_members = LookupTable(groups, ["group_id"]).attach(
        members, spread_by=APPLICANT
    )
    return enriched_members.selectExpr(
        APPLICANT,
        "group_id",
        "coalesce(n_members, 1) AS group_size",
        "coalesce(spans, in_train AND in_test) AS spans_train_test",
    )
