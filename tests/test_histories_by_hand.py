"""Tests for credit history reports, using synthetic rows and hand-computed results."""

import pytest

from loanloom.plans import applicants, history
from tests.helpers import assert_rows, make_rows_with_ids, write_tables

TRAIN = "application_train"
TEST = "application_test"


@pytest.fixture(scope="module")
def run(spark, tiny_dir, tmp_path_factory):
    """Return a function that runs a job on the synthetic tables.

    Credit 1 has a long gap and a duplicate month, credit 2 has an invalid status,
    and credit 4 has no bureau record.
    """
    balances = [(1, -14, "3"), (1, -3, "1"), (1, -2, "2"), (1, -2, "5"), (1, -1, "0")]
    balances += [(2, -2, "1"), (2, -1, "C"), (2, 0, "c"), (4, 0, None)]
    balances += [(None, 0, "5"), (1, None, "5")]
    credits = [
        (1, 10, "Closed", "card", 100.0, float("nan"), -500),
        (1, 30, "Active", "loan", 1.0, 1.0, -1),
        (2, None, "Active", None, 50.0, 5.0, -90),
        (3, 20, "Active", "card", None, 7.0, None),
        (None, 10, "Active", "card", 1.0, 1.0, -1),
    ]
    columns = "sk_id_bureau sk_id_curr credit_active credit_type amt_granted amt_debt days_opened"
    labels = [(10, 1), (10, 0), (20, 0), (30, 0), (40, None), (None, 1)]
    input_dir = write_tables(
        tmp_path_factory.mktemp("histories"),
        tiny_dir,
        bureau_balance=make_rows_with_ids(
            "sk_id_bureau months_balance status", balances
        ),
        bureau=make_rows_with_ids(columns, credits),
        application_train=make_rows_with_ids("sk_id_curr target", labels),
        application_test=make_rows_with_ids("sk_id_curr", [(20,)]),
    )
    return lambda job: job(spark, input_dir)


def test_credit_history_summary(run):
    expected = [(1, 4, -14, -1, "0", 3, 0, 3, -2), (2, 3, -2, 0, "X", 1, 1, 1, -2)]
    expected += [(4, 1, 0, 0, "X", 0, 1, None, None)]
    assert_rows(run(history.credit_history_summary), expected)


def test_balance_history_gaps(run):
    assert_rows(run(history.balance_history_gaps), [(1, -13, -4, 10)])


def test_reporting_gap_ends_arrears_spell(run):
    expected = [(1, -14, -14, 1, 3, "unreported"), (1, -3, -2, 2, 2, "cured")]
    assert_rows(run(history.arrears_spells), [*expected, (2, -2, -2, 1, 1, "closed")])


def test_rolling_arrears_window_spans_months_not_rows(run):
    assert_rows(
        run(history.rolling_arrears).where("sk_id_bureau <> 2"),
        [(1, -14, "3", 1, 1, 3), (1, -3, "1", 2, 2, 3), (1, -2, "2", 2, 2, 2)]
        + [(1, -1, "0", 3, 2, 2), (4, 0, "X", 1, 0, None)],
    )


def test_roll_rates_exclude_transitions_across_gaps(run):
    assert_rows(
        run(history.status_roll_rates),
        [("1", "2", 1, 1, 0.5), ("1", "C", 1, 1, 0.5)]
        + [("2", "0", 1, 1, 1.0), ("C", "X", 1, 1, 1.0)],
    )


def test_statuses_without_observed_transitions_are_absorbing(run):
    result = run(history.status_projection)
    assert result.count() == 25 * 8
    expected = [
        (month, *row) for month in range(25) for row in [("0", 1.0), ("X", 2.0)]
    ]
    assert_rows(result.where("expected_credits > 0"), expected)


def test_projection_compounds_roll_rates(spark, tiny_dir, tmp_path):
    balances = [(1, -1, "1"), (1, 0, "1"), (2, -1, "1"), (2, 0, "C")]
    balance_rows = make_rows_with_ids("sk_id_bureau months_balance status", balances)
    write_tables(tmp_path, tiny_dir, bureau_balance=balance_rows)
    result = history.status_projection(spark, str(tmp_path))
    assert_rows(
        result.where("months_ahead = 3 AND expected_credits > 0"),
        [(3, "1", 0.125), (3, "C", 1.875)],
    )


def test_conflicts_use_latest_known_status(run):
    expected = [
        (1, 10, -1, "0", "closed_but_running"),
        (2, None, -1, "C", "active_but_closed"),
    ]
    assert_rows(run(history.credit_status_conflicts), expected)


def test_vintage_curves(run):
    ages = [
        ("card", 0),
        ("card", 11),
        ("card", 12),
        ("card", 13),
        (None, 0),
        (None, 1),
        (None, 2),
    ]
    assert_rows(run(history.vintage_curves), [(*age, 1, 1, 1.0) for age in ages])


def test_applicant_credit_profile(run):
    no_credit = (0, 0, 0.0, 0.0, None, 0, 0, None)
    no_history = (1, 1, 0.0, 7.0, None, 0, 0, None)
    assert_rows(
        run(applicants.applicant_credit_profile),
        [
            (TRAIN, 10, 1, 1, 0, 100.0, 0.0, -500, 4, 3, 3),
            (TRAIN, 20, 0, *no_history),
            (TEST, 20, None, *no_history),
            (TRAIN, 30, 0, *no_credit),
            (TRAIN, 40, None, *no_credit),
        ],
    )


def test_default_rate_by_history(run):
    segments = ("no_credit", "no_status")
    no_default_rows = [
        (period, segment, 1, 0, 0.0)
        for period in ("all", "last_12")
        for segment in segments
    ]
    assert_rows(
        run(applicants.default_rate_by_history),
        [("all", "3", 1, 1, 1.0), ("last_12", "2", 1, 1, 1.0), *no_default_rows],
    )
