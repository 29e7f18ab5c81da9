"""Cross-validation of a default-risk model that also uses credit records and monthly arrears."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.models.features import CREDIT_RECORD_FEATURES
from loanloom.models.scorecard import fit_scorecard
from loanloom.operators.frames import aggregate, union_all, with_columns
from loanloom.operators.ranking import discrimination_metrics
from loanloom.plans.applicants import get_applicants_with_id, with_credit_profile
from loanloom.plans.cleaning import fit_amount_caps
from loanloom.recipe import APPLICANT, BALANCE, BUREAU, LABEL, TRAIN
from loanloom.session import map_concurrently
from loanloom.sources.scratch import materialize, resolve_work_folder
from loanloom.sources.tables import read_tables, write_table

logger = logging.getLogger(__name__)

SCORES_TABLE = "out_of_fold_scores"
METRICS_TABLE = "fold_metrics"

# Keeps the log loss finite when a tree model assigns probability 0 to the true class.
_MIN_PROBABILITY = 1e-15


def load_applicants_with_folds(
    spark: SparkSession, data_dir: str, n_folds: int
) -> DataFrame:
    """Load raw labelled applicants with their credit profiles and assign a ``fold`` by id hash."""
    train_df, bureau_df, balance_df = read_tables(
        spark, data_dir, [TRAIN, BUREAU, BALANCE]
    ).values()
    labelled_df = get_applicants_with_id(train_df.drop(recipe.FREE_TEXT_COLUMN)).where(
        recipe.IS_LABELLED
    )
    applicants = with_credit_profile(labelled_df, bureau_df, balance_df)
    return materialize(
        with_columns(applicants, fold=f"pmod(xxhash64({APPLICANT}), {n_folds})")
    )


def evaluate_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute n_applicants, exact auc and log_loss per group from the ``probability`` column."""
    scored_df = scores.where("probability IS NOT NULL")
    true_class_prob = f"IF({LABEL} = 1, probability, 1 - probability)"
    loss_df = aggregate(
        scored_df,
        group_cols,
        n_applicants="count(*)",
        log_loss=f"avg(-ln(greatest({true_class_prob}, {_MIN_PROBABILITY})))",
    )
    auc_df = discrimination_metrics(scored_df, group_cols, "probability", LABEL).select(
        *group_cols, "auc"
    )
    return loss_df.join(auc_df, list(group_cols))


def default_model_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores for all labelled applicants.

    Caps and the model are fitted on the training folds only. Each fold's AUC and log loss are
    logged and written alongside the scores.
    """
    output_dir = resolve_work_folder(spark, work_dir, "cross-validation")
    applicants = load_applicants_with_folds(spark, data_dir, n_folds)

    def score_fold(fold: int) -> DataFrame:
        train_df = applicants.where(f"fold <> {fold}")
        caps = fit_amount_caps(train_df)
        model = fit_scorecard(train_df, caps, CREDIT_RECORD_FEATURES, tolerance=1e-4)
        scored_df = model.score(applicants.where(f"fold = {fold}"))
        return scored_df.selectExpr(APPLICANT, LABEL, "fold", "probability")

    scores_by_fold = map_concurrently(spark, range(n_folds), score_fold)
    scores = write_table(union_all(scores_by_fold.values()), output_dir, SCORES_TABLE)
    metrics = write_table(evaluate_scores(scores, ["fold"]), output_dir, METRICS_TABLE)
    for row in sorted(metrics.collect()):
        logger.info("Fold %d: AUC %s, log loss %.4f", row.fold, row.auc, row.log_loss)
    return scores
