"""Validate the models against NumPy reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from loanloom import recipe
from loanloom.models import backtest, scoring, search, segments, validation
from loanloom.plans import common_sql as sql
from loanloom.streaming.applications import stream_default_scores
from loanloom.streaming.final_tables_sql import STREAM_CLEAN_APPLICATIONS
from tests.helpers import get_executed_plan, run_sql, write_tables

MAIN_FEATURES = list(recipe.MAIN_RISK_COLUMNS)


def query_to_pandas(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def auc(labels, scores):
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def build_design_matrix(df, training):
    scaled = (df[MAIN_FEATURES] - training[MAIN_FEATURES].mean()) / training[
        MAIN_FEATURES
    ].std()
    return scaled.fillna(0).assign(intercept=1.0)


def fit_reference_model(data_dir):
    training = query_to_pandas(
        data_dir, f"FROM {sql.CLEAN_TRAIN} WHERE target IN (0, 1)"
    )
    x = build_design_matrix(training, training).to_numpy()
    y = training.target.to_numpy()
    penalty = np.diag([0.01] * len(MAIN_FEATURES) + [0.0])
    weights = np.zeros(len(MAIN_FEATURES) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    return training, pd.Series(weights, [*MAIN_FEATURES, "intercept"])


def assert_optimal(spark, data_dir):
    training, weights = fit_reference_model(data_dir)
    actual = scoring.default_model_fit(spark, data_dir).toPandas().set_index("feature")
    np.testing.assert_allclose(actual.weight[weights.index], weights, atol=1e-3)
    np.testing.assert_allclose(
        actual.mean_value[MAIN_FEATURES], training[MAIN_FEATURES].mean()
    )
    np.testing.assert_allclose(
        actual.std_dev[MAIN_FEATURES], training[MAIN_FEATURES].std()
    )


def test_fitted_model_matches_reference_model(spark, data_dir):
    assert_optimal(spark, data_dir)


def test_constant_features_and_separable_labels(spark, tiny_dir, tmp_path):
    rows = [
        {"row_id": i, "sk_id_curr": i, "target": int(i < 3), "days_birth": i}
        for i in range(9)
    ]
    assert_optimal(spark, write_tables(tmp_path, tiny_dir, application_train=rows))


def test_streaming_scores_match_reference_model(spark, data_dir):
    training, weights = fit_reference_model(data_dir)
    feed = (
        query_to_pandas(data_dir, STREAM_CLEAN_APPLICATIONS)
        .set_index("event_id")
        .sort_index()
    )
    actual = (
        stream_default_scores(spark, data_dir)
        .toPandas()
        .set_index("event_id")
        .sort_index()
    )
    assert actual.index.equals(feed.index) and actual.sk_id_curr.isna().any()
    expected = 1 / (1 + np.exp(-build_design_matrix(feed, training) @ weights))
    np.testing.assert_allclose(actual.probability, expected, atol=1e-3)


@pytest.mark.parametrize(
    "labels", [[], [0, 0, 0, None, 2]], ids=["no rows", "one label"]
)
def test_no_classifier_is_fitted_without_both_classes(
    spark, tiny_dir, tmp_path, labels
):
    train = [
        {"row_id": i, "sk_id_curr": i, "target": label}
        for i, label in enumerate(labels)
    ]
    input_dir = write_tables(
        tmp_path,
        tiny_dir,
        application_train=train,
        application_test=[{"row_id": 1}],
        application_feed=read_rows(tiny_dir, recipe.APPLICATION_FEED)[:1],
        bureau=[],
        bureau_balance=[],
    )
    assert scoring.default_model_fit(spark, input_dir).collect() == []
    assert search.default_model_search(spark, input_dir).collect() == []
    assert segments.applicant_segments(spark, input_dir).where(
        "distance = 0"
    ).count() == len(labels)
    for job, n_rows in (
        (scoring.default_scores, len(labels) + 1),
        (scoring.default_score_reasons, len(labels) + 1),
        (validation.default_model_validation, labels.count(0)),
        (stream_default_scores, 1),
    ):
        assert [row.probability for row in job(spark, input_dir).collect()] == [
            None
        ] * n_rows


def with_external_score(scores, data_dir):
    dedup_sql = sql.deduplicate("application_train", "sk_id_curr")
    external_scores = query_to_pandas(
        data_dir, f"SELECT sk_id_curr, ext_score_2 FROM {dedup_sql}"
    )
    return scores.merge(external_scores.fillna({"ext_score_2": 0}), on="sk_id_curr")


def test_scores_are_calibrated_and_outperform_best_external_score(spark, sample_dir):
    scores = scoring.default_scores(spark, sample_dir).toPandas()
    assert scores.probability.between(0, 1).all() and scores.sk_id_curr.isna().any()
    labelled = with_external_score(scores[scores.target.isin([0, 1])], sample_dir)
    assert labelled.probability.mean() == pytest.approx(
        labelled.target.mean(), abs=0.002
    )
    assert auc(labelled.target, labelled.probability) > auc(
        labelled.target, -labelled.ext_score_2
    )


def test_model_is_robust_to_external_score_outlier(spark, sample_dir, tmp_path):
    train = read_rows(sample_dir, recipe.TRAIN)
    train[0] |= dict.fromkeys(recipe.EXTERNAL_SCORES, 1e9)
    input_dir = write_tables(
        tmp_path, sample_dir, application_train=train, application_test=[]
    )
    scores = (
        scoring.default_scores(spark, input_dir).where(recipe.IS_LABELLED).toPandas()
    )
    joined = with_external_score(scores, input_dir)
    assert (
        auc(joined.target, joined.probability)
        > auc(joined.target, -joined.ext_score_2) + 0.03
    )


def test_ids_and_unlabelled_rows_do_not_affect_scores(spark, tiny_dir, tmp_path):
    train = read_rows(tiny_dir, recipe.TRAIN)
    rekeyed = [row | {"sk_id_curr": -row["row_id"]} for row in train]
    input_dir = write_tables(
        tmp_path, tiny_dir, application_train=train, application_test=rekeyed
    )

    def get_scores(data_dir, table):
        scores = scoring.default_scores(spark, data_dir).where(
            f"table_name = '{table}'"
        )
        return scores.toPandas().set_index("row_id").probability

    original = get_scores(tiny_dir, recipe.TRAIN)
    np.testing.assert_allclose(
        get_scores(input_dir, recipe.TEST)[original.index], original
    )


def test_score_reasons_identify_features_that_increase_risk(
    spark, sample_dir, tmp_path
):
    train = read_rows(sample_dir, recipe.TRAIN)
    low_risk_row = train[0] | dict.fromkeys(recipe.EXTERNAL_SCORES, 0.9)
    test = [
        low_risk_row | {"row_id": i, "sk_id_curr": i, score_column: 0.01}
        for i, score_column in enumerate(recipe.EXTERNAL_SCORES[1:])
    ]
    input_dir = write_tables(
        tmp_path, sample_dir, application_train=train, application_test=test
    )
    reasons = (
        scoring.default_score_reasons(spark, input_dir).toPandas().sort_values("place")
    )
    top_reasons = reasons[(reasons.table_name == recipe.TEST) & (reasons.place == 1)]
    assert list(top_reasons.sort_values("row_id").column_name) == [
        "ext_score_2",
        "ext_score_3",
    ]
    per_application = reasons.dropna().groupby(["table_name", "row_id"]).log_odds_added
    assert (
        per_application.size().max() == 3
        and per_application.is_monotonic_decreasing.all()
    )
    assert reasons.log_odds_added.min() > 0


def test_out_of_fold_scores_generalise_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = validation.default_model_validation(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert scores.fold.value_counts(normalize=True).between(0.1, 0.3).all()
    assert scores.probability.mean() == pytest.approx(scores.target.mean(), abs=0.01)
    joined = with_external_score(scores, sample_dir)
    assert auc(joined.target, joined.probability) > auc(
        joined.target, -joined.ext_score_2
    )
    for row in spark.read.parquet(
        f"{tmp_path}/cross-validation/fold_metrics.parquet"
    ).collect():
        fold = scores[scores.fold == row.fold]
        assert row.auc == pytest.approx(auc(fold.target, fold.probability))
        true_class_prob = abs(1 - fold.target - fold.probability)
        assert row.log_loss == pytest.approx(-np.log(true_class_prob).mean())

    first_fold = scores[scores.fold == 0].set_index("sk_id_curr").probability
    train = [
        row | {"target": 1} if row["sk_id_curr"] in first_fold.index else row
        for row in read_rows(sample_dir, recipe.TRAIN)
    ]
    bureau_tables = {
        table: read_rows(sample_dir, table) for table in (recipe.BUREAU, recipe.BALANCE)
    }
    input_dir = write_tables(
        tmp_path / "relabelled", sample_dir, application_train=train, **bureau_tables
    )
    rescored = (
        validation.default_model_validation(spark, input_dir)
        .toPandas()
        .set_index("sk_id_curr")
    )
    np.testing.assert_allclose(
        rescored.probability[first_fold.index], first_fold, atol=1e-9
    )


def test_model_search_saves_best_candidate_for_scoring(spark, sample_dir, tmp_path):
    report = search.default_model_search(spark, sample_dir, str(tmp_path)).toPandas()
    assert set(report.family) == {"logistic", "forest", "boosting"}
    assert list(report[report.is_best].mean_log_loss) == [report.mean_log_loss.min()]
    assert report.mean_auc.min() > 0.6
    applicants = validation.load_applicants_with_folds(spark, sample_dir, 3)
    scored = search.score_with_best_model(applicants, str(tmp_path)).toPandas()
    assert auc(scored.target, scored.probability) > auc(
        scored.target, -scored.ext_score_2
    )


def test_large_model_search_caches_one_fold_at_a_time(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(search, "_ROWS_IN_TRAINING", 1)
    cache_manager = spark._jsparkSession.sharedState().cacheManager()
    n_before = cache_manager.numCachedEntries()
    cache_states = []
    original_fit = search.Candidate.fit

    def fit_spy(candidate, vectors):
        cache_states.append(
            (
                "InMemoryTableScan" in get_executed_plan(vectors),
                cache_manager.numCachedEntries() - n_before,
            )
        )
        return original_fit(candidate, vectors)

    monkeypatch.setattr(search.Candidate, "fit", fit_spy)
    search.default_model_search(
        spark, tiny_dir, candidates=search.CANDIDATES[:2], n_folds=2
    )
    assert cache_states == [(True, 1)] * 5
    assert cache_manager.numCachedEntries() == n_before


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < 8:
            min_sq_dists = ((points[:, None] - centroids) ** 2).sum(2).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        for _ in range(100):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(2)
            nearest = sq_dists.argmin(1)
            centroids = np.array(
                [points[nearest == k].mean(0) for k in np.unique(nearest)]
            )
        costs.append(sq_dists.min(1).sum())
    return min(costs)


def test_segments_converge_to_compact_clusters(spark, data_dir):
    actual = (
        segments.applicant_segments(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    cleaned = (
        query_to_pandas(data_dir, f"FROM {sql.CLEAN_TRAIN}")
        .set_index("row_id")
        .sort_index()
    )
    features = cleaned[list(segments.SEGMENT_COLUMNS)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(actual.segment).mean()
    assert actual.index.equals(cleaned.index) and set(actual.segment) == set(
        range(1, 9)
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.segment - 1]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances == distances.min(1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 1.2 * best_kmeans_cost(points.to_numpy())


def test_backtest_scores_only_unseen_applicants_with_saved_model(
    spark, tiny_dir, tmp_path
):
    def make_applications(*rows):
        columns = ("sk_id_curr", "target", "days_birth", "branch_code")
        return [dict(zip(columns, row), row_id=i) for i, row in enumerate(rows)]

    train = make_applications((1, 1, 1), (2, 0, 2), (3, 1, 3), (4, 0, 4), (5, None, 0))
    later = [(6, 1, 1, "a"), (6, 0, 4, "b"), (7, 0, 3, "a"), (8, 0, 9, None)]
    later = make_applications(*later, (5, 1, 1, "a"), (None, 1, 1, "a"), (9, 2, 1, "a"))
    write_tables(
        tmp_path, tiny_dir, application_train=train, later_application_train=later
    )
    training, weights = fit_reference_model(tmp_path)
    unseen = training.head(3).assign(days_birth=[1, 3, 9])
    p = 1 / (1 + np.exp(-build_design_matrix(unseen, training).to_numpy() @ weights))
    squared_errors = (p - [1, 0, 0]) ** 2

    scoring.default_model_fit(spark, str(tmp_path), str(tmp_path / "work"))
    write_tables(
        tmp_path, tiny_dir, application_train=[row | {"target": 0} for row in train]
    )
    actual = backtest.default_model_backtest(
        spark, str(tmp_path), str(tmp_path / "work")
    ).collect()
    assert {row[:4]: row[4:] for row in actual} == {
        (False, "a", 2, 1): pytest.approx(
            (p[:2].mean(), squared_errors[:2].mean()), abs=1e-3
        ),
        (False, None, 1, 0): pytest.approx((p[2], squared_errors[2]), abs=1e-3),
        (True, None, 3, 1): pytest.approx((p.mean(), squared_errors.mean()), abs=1e-3),
    }
    single_class_report = backtest.default_model_backtest(
        spark, str(tmp_path)
    ).collect()
    assert [row[4:] for row in single_class_report] == [(None, None)] * 3
