"""Model selection and hyperparameter search with cross-validation."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.models.features import CREDIT_RECORD_FEATURES
from loanloom.models.validation import load_applicants_with_folds, evaluate_scores
from loanloom.operators.cleaning import Caps
from loanloom.operators.frames import aggregate, constant_table, union_all
from loanloom.plans.cleaning import (
    clean_application_values,
    fit_amount_caps,
    load_caps,
    fit_and_save_caps,
)
from loanloom.recipe import APPLICANT, LABEL
from loanloom.session import map_concurrently
from loanloom.sources.files import join_path
from loanloom.sources.scratch import materialize, resolve_work_folder

BEST_MODEL = "best_model"

_FOLDER = "model-search"
# Each running fit holds its own copy of the data in memory, so limit parallelism on larger tables.
_ROWS_IN_TRAINING = 20_000_000
_REPORT_SCHEMA = (
    "family STRING, settings STRING, n_folds BIGINT,"
    " mean_auc DOUBLE, mean_log_loss DOUBLE, is_best BOOLEAN"
)


@dataclass(frozen=True)
class Candidate:
    """A Spark ML classifier with one set of hyperparameters."""

    family: str
    learner: Callable[..., Estimator]
    settings: Mapping[str, float]

    def fit(self, vectors: DataFrame) -> PipelineModel:
        return Pipeline(stages=[self.learner(labelCol=LABEL, **self.settings)]).fit(
            vectors
        )


CANDIDATES = (
    Candidate("logistic", LogisticRegression, {"regParam": 0.001, "tol": 1e-4}),
    Candidate("logistic", LogisticRegression, {"regParam": 0.1, "tol": 1e-4}),
    Candidate(
        "forest", RandomForestClassifier, {"numTrees": 20, "maxDepth": 4, "seed": 1}
    ),
    Candidate(
        "forest", RandomForestClassifier, {"numTrees": 20, "maxDepth": 7, "seed": 1}
    ),
    Candidate(
        "boosting",
        GBTClassifier,
        {"maxIter": 8, "maxDepth": 3, "stepSize": 0.3, "seed": 1},
    ),
)


def _build_feature_vectors(applicants: DataFrame, caps: Caps) -> DataFrame:
    feature_exprs = ", ".join(
        f"double({expr})" for expr in CREDIT_RECORD_FEATURES.values()
    )
    cleaned_df = clean_application_values(applicants, caps, unfilled=[APPLICANT])
    return cleaned_df.withColumn(
        "features", array_to_vector(F.expr(f"array({feature_exprs})"))
    )


@contextmanager
def _cache_vectors(vectors: DataFrame) -> Iterator[DataFrame]:
    """Cache the decoded vectors, since estimators scan them two or three times before training."""
    try:
        vectors.persist().count()
        yield vectors
    finally:
        vectors.unpersist()


def _predict(model: PipelineModel, vectors: DataFrame) -> DataFrame:
    scored_df = model.transform(vectors).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    return scored_df.drop("features", "rawPrediction", "prediction")


def score_with_best_model(applicants: DataFrame, work_dir: str) -> DataFrame:
    """Add ``probability`` to applicants with credit profiles, using the saved best model."""
    search_dir = join_path(work_dir, _FOLDER)
    model = PipelineModel.load(join_path(search_dir, BEST_MODEL))
    return _predict(
        model,
        _build_feature_vectors(
            applicants, load_caps(applicants.sparkSession, search_dir)
        ),
    )


def _trainable_folds(applicants: DataFrame) -> list[int]:
    """Return the folds whose training split contains both classes."""
    fold_labels = applicants.select("fold", LABEL).distinct().collect()
    folds = sorted({fold for fold, _ in fold_labels})
    return [
        f
        for f in folds
        if len({label for fold, label in fold_labels if fold != f}) == 2
    ]


def default_model_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    candidates: tuple[Candidate, ...] = CANDIDATES,
    n_folds: int = 3,
) -> DataFrame:
    """Rank the candidates by held-out log loss, then refit the best on all applicants and save it.

    Caps are fitted on each fold's training split. The report is empty if no fold can be trained.
    """
    applicants = load_applicants_with_folds(spark, data_dir, n_folds)
    folds = _trainable_folds(applicants)
    if not folds:
        return constant_table(spark, _REPORT_SCHEMA, [])

    def build_fold_vectors(fold: int) -> DataFrame:
        caps = fit_amount_caps(applicants.where(f"fold <> {fold}"))
        return materialize(
            _build_feature_vectors(applicants, caps).select("fold", LABEL, "features")
        )

    def fit_and_score(fold: int, vectors: DataFrame, candidate_idx: int) -> DataFrame:
        model = candidates[candidate_idx].fit(vectors.where(f"fold <> {fold}"))
        scored_df = _predict(model, vectors.where(f"fold = {fold}"))
        return scored_df.selectExpr(f"{candidate_idx} AS candidate", "*")

    def score_fold(fold: int) -> DataFrame:
        with _cache_vectors(vectors_by_fold[fold]) as vectors:
            run_trial = partial(fit_and_score, fold, vectors)
            scores = map_concurrently(
                spark, range(len(candidates)), run_trial, parallelism
            )
            return materialize(union_all(scores.values()))

    vectors_by_fold = map_concurrently(spark, folds, build_fold_vectors)
    parallelism = max(2, _ROWS_IN_TRAINING // applicants.count())
    scores_by_fold = map_concurrently(
        spark, folds, score_fold, max(1, parallelism // len(candidates))
    )
    results = aggregate(
        evaluate_scores(union_all(scores_by_fold.values()), ["candidate", "fold"]),
        ["candidate"],
        n_folds="count(*)",
        auc="avg(auc)",
        log_loss="avg(log_loss)",
    ).collect()
    best_result = min(results, key=lambda row: (row.log_loss, row.candidate))

    search_dir = resolve_work_folder(spark, work_dir, _FOLDER)
    fit_and_save_caps(applicants, search_dir)
    train_df = _build_feature_vectors(applicants, load_caps(spark, search_dir)).select(
        LABEL, "features"
    )
    with _cache_vectors(train_df) as vectors:
        best_model = candidates[best_result.candidate].fit(vectors)
    best_model.write().overwrite().save(join_path(search_dir, BEST_MODEL))

    def to_report_row(row) -> tuple:
        candidate = candidates[row.candidate]
        params = ", ".join(
            f"{name}={value}" for name, value in candidate.settings.items()
        )
        return (
            candidate.family,
            params,
            row.n_folds,
            row.auc,
            row.log_loss,
            row is best_result,
        )

    return constant_table(spark, _REPORT_SCHEMA, map(to_report_row, sorted(results)))
