"""Jobs that apply each cleaning rule in isolation to show its effect on a table."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.operators import cleaning as rules
from loanloom.plans import cleaning
from loanloom.recipe import BALANCE_UPDATES, LABEL, TEST, TRAIN
from loanloom.sources.tables import read_table


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing genders in the training table."""
    return cleaning.fill_gender(read_table(spark, data_dir, TRAIN))


def flag_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add flag_unemployed to the training table."""
    return cleaning.flag_unemployed(read_table(spark, data_dir, TRAIN))


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the days_employed sentinel in the training table with 0."""
    return cleaning.replace_days_employed_sentinel(read_table(spark, data_dir, TRAIN))


def cap_at_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each amount column in the training table at its 99th percentile."""
    train = read_table(spark, data_dir, TRAIN)
    return rules.cap_at_quantile(train, recipe.CAPPED_AMOUNTS, recipe.CAP_QUANTILE)


def apply_fitted_caps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the saved training caps to the amount columns in the test table."""
    caps = cleaning.load_or_fit_caps(spark, data_dir, work_dir)
    return rules.apply_caps(read_table(spark, data_dir, TEST), caps)


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the training table with 0, excluding the label."""
    return rules.fill_numeric(read_table(spark, data_dir, TRAIN), exclude=[LABEL])


def fill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all missing values in the test table with zero, using the rule for credit records."""
    return rules.fill_all(read_table(spark, data_dir, TEST))


def coerce_to_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid codes in the status update feed with the unknown code."""
    return cleaning.coerce_status(read_table(spark, data_dir, BALANCE_UPDATES))
