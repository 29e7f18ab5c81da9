"""Check the risk reports against hand-calculated results for a small synthetic dataset."""

from math import log, sqrt

import pytest

from loanloom.plans import risk
from tests.helpers import assert_rows, make_rows_with_ids, write_tables

COLUMNS = "sk_id_curr target code_gender amt_credit ext_score_1 branch_code"
# Four labelled rows remain after deduplication. The top two loans tie, so the 100 cap is a no-op.
TRAIN = [
    (1, 1, "M", 20.0, 0.2, "a"),
    (2, 0, "M", 20.0, 0.2, "a"),
    (None, 0, None, 100.0, 0.8, "a"),
    (4, 1, "F", None, float("nan"), None),
    (1, 0, "F", 100.0, 0.9, "b"),
    (None, 1, "F", 1.0, 0.1, "b"),
    (5, None, "F", 50.0, 0.5, "a"),
]


def make_runner(spark, tiny_dir, input_dir, train):
    test = make_rows_with_ids("code_gender amt_credit", [("M", 100.0), ("new", 500.0)])
    train = make_rows_with_ids(COLUMNS, train)
    write_tables(input_dir, tiny_dir, application_train=train, application_test=test)

    def run(job, column=None):
        report = job(spark, str(input_dir))
        return (
            report.where(f"column_name = '{column}'").drop("column_name")
            if column
            else report
        )

    return run


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    return make_runner(spark, tiny_dir, tmp_path, TRAIN)


def test_default_rate_by_category(run):
    expected = [("M", 2, 1, 0.5, 1.0), ("F", 1, 1, 1.0, 2.0), ("XNA", 1, 0, 0.0, 0.0)]
    assert_rows(run(risk.default_rate_by_category, "code_gender"), expected)


def test_cube_distinguishes_subtotals_from_null_values(run):
    columns = ["rolled_up", "code_gender", "n_applicants", "n_defaults"]
    cube = run(risk.default_rate_cube).select(columns)
    by_gender = [("M", 2, 1), ("F", 1, 1), ("XNA", 1, 0)]
    overall = [(None, 4, 2)]
    assert_rows(
        cube,
        [(n, *row) for n in range(16) for row in (overall if n & 4 else by_gender)],
    )


def test_equal_values_share_a_decile(run):
    expected = [
        (1, 0.0, 0.0, 1, 1, 1.0),
        (3, 20.0, 20.0, 2, 1, 0.5),
        (8, 100.0, 100.0, 1, 0, 0.0),
    ]
    assert_rows(run(risk.default_rate_by_decile, "amt_credit"), expected)


def test_risk_driver_strength(run):
    actual = run(risk.risk_driver_strength).where(
        "column_name IN ('code_gender', 'car_age')"
    )
    # Smoothed default vs. non-default shares: F is 1.5/3.5 vs. 0.5/3.5, XNA the reverse, M equal.
    assert_rows(actual, [("code_gender", 3, 2 * log(3) / 3.5), ("car_age", 1, 0.0)])


def test_drift_includes_bins_present_in_only_one_table(run):
    shares = [(2 / 7, 0.5), (4 / 7, 0.0001), (1 / 7, 0.0001), (0.0001, 0.5)]
    psi = sum((test - train) * log(test / train) for train, test in shares)
    assert_rows(run(risk.train_test_drift, "code_gender"), [(4, psi, 1 / 7, 0.0)])


def test_correlation_with_label_and_constant_column(run):
    pair_filter = "column_a = 'amt_credit' AND column_b IN ('target', 'car_age')"
    # The loan amounts 20, 20, 100 and 0 deviate from their mean by -15, -15, 65 and -35.
    assert_rows(
        run(risk.correlation_matrix).where(pair_filter).drop("column_a"),
        [("target", 4, -50 / sqrt(5900)), ("car_age", 4, None)],
    )


def test_max_amount_falls_in_last_histogram_bin(run):
    bin_counts = {0: (1, 1), 4: (2, 1), 10: (1, 0), 19: (1, 0)}
    expected = [
        (bin_id, 5.0 * bin_id, *bin_counts.get(bin_id, (0, 0))) for bin_id in range(20)
    ]
    assert_rows(run(risk.amount_histograms, "amt_credit"), expected)


def test_branch_amount_quartiles(run):
    expected = [("a", None, 4, 20.0, 35.0, 62.5), (None, None, 1, 0.0, 0.0, 0.0)]
    assert_rows(run(risk.branch_amount_quartiles, "amt_credit"), expected)


def test_auc_gives_tied_scores_half_weight(run):
    unscored = [(name, 0, 0, None, None) for name in ("ext_score_2", "ext_score_3")]
    assert_rows(
        run(risk.score_discrimination), [("ext_score_1", 1, 2, 0.75, 0.5), *unscored]
    )


def test_lift_correlation_and_auc_are_null_without_defaults(spark, tiny_dir, tmp_path):
    run = make_runner(
        spark, tiny_dir, tmp_path, [(row[0], 0, *row[2:]) for row in TRAIN[:3]]
    )
    by_gender = [("M", 2, 0, 0.0, None), ("XNA", 1, 0, 0.0, None)]
    assert_rows(run(risk.default_rate_by_category, "code_gender"), by_gender)
    assert_rows(run(risk.score_discrimination, "ext_score_1"), [(0, 3, None, None)])
    assert run(risk.correlation_matrix).where("column_b = 'target'").dropna().isEmpty()
