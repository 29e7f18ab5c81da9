"""Check physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from loanloom.plans import cleaning, deliveries, history, keys, quality, risk
from tests.helpers import get_executed_plan, settings


@pytest.fixture
def plan(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda job: get_executed_plan(job(spark, tiny_dir))


@pytest.mark.parametrize(
    "job, columns",
    [
        (keys.primary_key_check, {"sk_id_curr", "sk_id_bureau", "months_balance"}),
        (keys.train_test_overlap, {"row_id", "sk_id_curr", "target"}),
        (
            risk.default_rate_cube,
            {"row_id", "sk_id_curr", "target", *risk.CUBE_DIMENSIONS},
        ),
    ],
)
def test_unused_columns_are_pruned(plan, job, columns):
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan(job))
    assert set(re.findall(r"(\w+):", ",".join(scans))) == columns


def test_filters_are_pushed_down(plan):
    assert "EqualTo(table_name,application_train)" in plan(deliveries.csv_scan)
    assert "PushedFilters: [In(row_id" in plan(quality.preview)


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (cleaning.clean_bureau, 0),
        (cleaning.clean_bureau_balance, 0),
        (deliveries.csv_scan, 0),
        (cleaning.clean_application_train, 1),
        (cleaning.dedup_keep_first, 1),
        (history.arrears_spells, 2),
        (history.rolling_arrears, 2),
    ],
)
def test_number_of_shuffles(plan, job, n_shuffles):
    assert len(re.findall(r"\bExchange ", plan(job))) == n_shuffles


def test_monthly_statuses_are_aggregated_without_sorting(plan):
    assert "Sort" not in plan(history.credit_history_summary)
