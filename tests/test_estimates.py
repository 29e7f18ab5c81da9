"""Tests that approximate reports match brute-force results within their stated error bounds."""

import math
from collections import Counter

import pytest

from loanloom.plans.keys import approx_hot_keys
from loanloom.plans.outliers import approx_iqr_outliers, approx_quantile_caps
from loanloom.plans.quality import approx_distinct_profile
from tests.helpers import assert_near_rank, column_values, write_tables


def test_quantile_caps_are_within_rank_tolerance(spark, data_dir):
    rows = approx_quantile_caps(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        values = column_values(data_dir, row.table_name, row.column_name)
        assert_near_rank(row.cap, values, 0.99, 0.001)
        assert (row.n_values, row.n_above) == (
            len(values),
            sum(v > row.cap for v in values),
        )


def test_iqr_outlier_counts_match_approximate_quartiles(spark, data_dir):
    rows = approx_iqr_outliers(spark, data_dir).collect()
    assert len(rows) >= 76
    for row in rows:
        values = column_values(data_dir, row.table_name, row.column_name)
        assert_near_rank(row.q1, values, 0.25, 0.001)
        assert_near_rank(row.q3, values, 0.75, 0.001)
        margin = 1.5 * (row.q3 - row.q1) or math.inf
        assert row.n_values == len(values)
        assert row.n_outliers == sum(
            not row.q1 - margin <= v <= row.q3 + margin for v in values
        )


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = approx_distinct_profile(spark, data_dir).collect()
    assert len(rows) == 110
    for row in rows:
        values = column_values(data_dir, row.table_name, row.column_name)
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert min(1, row.n_values) <= row.approx_distinct <= row.n_values


def exact_hot_keys(data_dir):
    hot_keys = set()
    for table in ("bureau", "bureau_balance", "bureau_changes", "balance_updates"):
        ids = column_values(
            data_dir, table, "sk_id_curr" if table == "bureau" else "sk_id_bureau"
        )
        counts = Counter(ids)
        hot_keys |= {
            (table, key, n, len(ids))
            for key, n in counts.items()
            if 100 * n >= len(ids)
        }
    return hot_keys


def test_hot_keys_match_exact_counts(spark, data_dir):
    assert set(approx_hot_keys(spark, data_dir).collect()) == exact_hot_keys(data_dir)


def test_hot_key_threshold_is_inclusive(spark, tiny_dir, tmp_path):
    ids = [7 if i % 100 == 0 else 1000 + i for i in range(2900)] + [None] * 5000
    rows = [{"sk_id_curr": i, "sk_id_bureau": i} for i in ids]
    input_dir = write_tables(
        tmp_path,
        tiny_dir,
        bureau=rows,
        bureau_balance=[],
        bureau_changes=[],
        balance_updates=[],
    )
    assert approx_hot_keys(spark, input_dir).collect() == [("bureau", 7, 29, 2900)]


@pytest.mark.parametrize(
    "job", [approx_quantile_caps, approx_iqr_outliers, approx_hot_keys]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
