import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.operators import quantiles
from loanloom.operators.outliers import trim_outliers_iteratively
from loanloom.plans.outliers import iterative_outlier_fences
from tests.helpers import assert_rows, column_values

PROBABILITIES = [0.0, 0.25, 0.5, 0.99, 1.0]


def make_edge_case_columns(n):
    rng = np.random.default_rng(1)
    return {
        "long_tail": rng.lognormal(10, 3, n),
        "both_signs": rng.standard_cauchy(n),
        "one_hot_value": np.where(rng.random(n) < 1 / 3, 5.0, rng.normal(5, 0.01, n)),
        "crowded": 1e9 + rng.random(n) * 1e-4,
        "every_magnitude": 10.0 ** rng.uniform(-320, 300, n),
        "zeros": rng.choice([0.0, -0.0, 1.0], n),
        "constant": np.full(n, 0.1),
    }


@pytest.mark.parametrize("zoom_buckets", [quantiles.ZOOM_BUCKETS, 1])
def test_quantiles_are_exact_regardless_of_scan_count(spark, monkeypatch, zoom_buckets):
    monkeypatch.setattr(quantiles, "ZOOM_BUCKETS", zoom_buckets)
    columns = make_edge_case_columns(20_000)
    df = spark.createDataFrame(pa.table(columns))
    actual = quantiles.exact_quantiles(df, columns, PROBABILITIES)
    for name, values in columns.items():
        assert actual[name].n_values == len(values)
        expected = np.quantile(values, PROBABILITIES)
        np.testing.assert_allclose(actual[name].values, expected, rtol=1e-14)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(allow_infinity=False), max_size=40))
def test_order_statistics_match_sorted_values(spark, values):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    expected = sorted(value for value in values if value is not None and value == value)
    actual = quantiles.order_statistics(df, ["x"], np.linspace(0, 1, 41))
    assert (actual["x"].at if actual else {}) == dict(enumerate(expected))


@settings(database=None)
@given(st.integers(1, 10**14), st.integers(1, 9))
def test_interpolation_positions_include_last_index_of_decile(n_values, k):
    assert (k * n_values - 1) // 10 in quantiles.interpolation_positions(
        [k / 10], n_values
    )


def peel(values):
    remaining, n_iterations = np.array(values), 0
    while True:
        n_iterations += 1
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        inliers = (
            remaining[(remaining >= low) & (remaining <= high)]
            if q3 > q1
            else remaining
        )
        if len(inliers) == len(remaining):
            return (
                n_iterations,
                float(low),
                float(high),
                len(inliers),
                len(values) - len(inliers),
            )
        remaining = inliers


def test_iterative_trimming_matches_brute_force_on_edge_cases(spark):
    columns = {
        "doubling": [2.0**i for i in range(30)],
        "both_tails": [(-1.7) ** i for i in range(30)],
        "loses_its_spread": [1.0] * 22 + [2.0] + [1000.0] * 7,
        "on_the_fences": [-2.0] + [1.0] * 14 + [3.0] * 14 + [6.0],
        "single": [4.0] + [None] * 29,
    }
    expected = [
        (name, *peel([v for v in c if v is not None])) for name, c in columns.items()
    ]
    assert_rows(
        trim_outliers_iteratively(
            spark.createDataFrame(pa.table(columns)), list(columns)
        ),
        expected,
    )


def test_iterative_fences_match_brute_force(spark, data_dir):
    report = iterative_outlier_fences(spark, data_dir)
    columns = [row[:2] for row in report.collect()]
    assert len(columns) == 8
    assert_rows(report, [(*c, *peel(column_values(data_dir, *c))) for c in columns])


def test_iterative_fences_of_empty_tables(spark, empty_dir):
    assert iterative_outlier_fences(spark, empty_dir).collect() == []
