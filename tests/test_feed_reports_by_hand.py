"""Tests for point-in-time and source reports, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from loanloom import recipe
from loanloom.plans import diagnostics, point_in_time
from tests.helpers import assert_rows, make_rows_with_ids, write_tables


def day(day_of_month, seconds=0):
    return datetime(2025, 9, day_of_month, 23, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


@pytest.fixture(scope="module")
def folder(tiny_dir, tmp_path_factory):
    state_columns = "sk_id_bureau sk_id_curr credit_type credit_active days_overdue"
    changes = [
        (1, day(1, 601), day(1), "U", 1, 10, "card", "Active", 9),
        (2, day(3, 600), day(3), "D", 1),
        (3, day(3, -10), day(3), "I", 2, 10, None, "Closed", 0),
        (4, day(3), None, "D", 2),
    ]
    submissions = [
        (1, 10, day(1, -1)),
        (2, 10, day(1)),
        (3, 10, day(3)),
        (4, 99, day(3)),
    ]
    submissions += [(5, None, day(3)), (6, 10, None), (7, None, None), (2, 10, day(1))]
    applications = [
        ("m ", 0.0, 365243),
        ("m ", -1.0, 5),
        ("X", 9.0, None),
        ("?", None, -5),
    ]
    rules = [
        (i, recipe.TRAIN, "code_gender", value)
        for i, value in enumerate(["M", "F", "XNA"])
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        tiny_dir,
        bureau=make_rows_with_ids(state_columns, [(1, 10, "card", "Active", 0)]),
        bureau_changes=make_rows_with_ids(
            f"change_id received_at changed_at change_type {state_columns}",
            [*changes, changes[1]],
        ),
        application_feed=make_rows_with_ids(
            "event_id sk_id_curr submitted_at", submissions
        ),
        application_train=make_rows_with_ids(
            "code_gender amt_income_total days_employed", applications
        ),
        category_rules=make_rows_with_ids(
            "rule_id table_name column_name allowed_value", rules
        ),
        **dict.fromkeys([recipe.TEST, recipe.BALANCE, recipe.BALANCE_UPDATES], []),
    )


def test_applications_join_credit_record_as_of_submission(spark, folder):
    assert_rows(
        point_in_time.credit_record_at_submission(spark, folder).drop(
            "sk_id_curr", "submitted_at"
        ),
        [(1, 1, 1, 0), (2, 1, 1, 1), (3, 1, 0, 0), (6, None, None, None)]
        + [(event_id, 0, 0, 0) for event_id in (4, 5, 7)],
    )


def test_daily_portfolio_has_one_row_per_product_and_day(spark, folder):
    days = [None, *(date(2025, 9, day_of_month) for day_of_month in (1, 2, 3))]
    metrics = {
        "card": [(1, 1, 0), (1, 1, 1), (1, 1, 1), (0, 0, 0)],
        None: [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)],
    }
    expected = [
        (product, as_of, *row)
        for product, rows in metrics.items()
        for as_of, row in zip(days, rows)
    ]
    assert_rows(point_in_time.daily_portfolio(spark, folder), expected)


def test_implausible_values_excludes_sentinel(spark, folder):
    assert_rows(
        diagnostics.implausible_values(spark, folder).drop("table_name"),
        [("income_not_positive", 2, 50.0, 0), ("job_starts_later", 1, 25.0, 1)],
    )


def test_category_repair_suggestions(spark, folder):
    assert_rows(
        diagnostics.category_repair_suggestions(spark, folder).drop(
            "table_name", "column_name"
        ),
        [
            ("m ", 2, "M", "case_or_spaces"),
            ("X", 1, "XNA", "cut"),
            ("?", 1, None, None),
        ],
    )


def test_delay_of_exactly_ten_minutes_is_not_late(spark, folder):
    result = diagnostics.feed_delivery_report(spark, folder)
    assert_rows(
        result.where(f"table_name = '{recipe.BUREAU_CHANGES}'").drop("table_name"),
        [
            (date(2025, 9, 1), 1, 0, 0, 0, 1, 601.0, 601.0),
            (date(2025, 9, 3), 3, 1, 1, 1, 0, 295.0, 593.9),
        ],
    )
