"""Backtesting of the saved default-risk model on applicants labelled after training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanloom.models.scorecard import Scorecard
from loanloom.models.scoring import load_or_train_model
from loanloom.plans.applicants import get_applicants_with_id
from loanloom.recipe import APPLICANT, IS_LABELLED, LABEL, LATER_EXPORT_TABLES, TRAIN
from loanloom.sources.tables import read_tables


def backtest(model: Scorecard, labelled_df: DataFrame, by: str) -> DataFrame:
    """Compare predicted and observed defaults per ``by`` group and overall (``is_total``)."""
    agg_exprs = (
        f"grouping({by}) = 1 AS is_total",
        "count(*) AS n_applicants",
        f"count_if({LABEL} = 1) AS n_defaults",
        "avg(probability) AS mean_probability",
        f"avg(pow(probability - {LABEL}, 2)) AS brier_score",
    )
    report = model.score(labelled_df).rollup(by).agg(*map(expr, agg_exprs))
    return report.selectExpr("is_total", "* EXCEPT (is_total)")


def default_model_backtest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed defaults per branch for new applicants in the later export.

    Uses the model saved in ``work_dir``, or trains one on the first export if none exists.
    """
    train_df, later_df = read_tables(
        spark, data_dir, [TRAIN, LATER_EXPORT_TABLES[TRAIN]]
    ).values()
    unseen_df = (
        get_applicants_with_id(later_df)
        .where(IS_LABELLED)
        .join(train_df, APPLICANT, "left_anti")
    )
    return backtest(
        load_or_train_model(spark, data_dir, work_dir), unseen_df, by="branch_code"
    )
