"""Key and duplicate counts are exact, and task size stays bounded as the table grows."""

import re
from collections import Counter

from loanloom.operators import skew
from loanloom.operators.dedup import count_exact_duplicates
from loanloom.operators.keys import check_primary_key, count_rows_per_key
from tests.helpers import assert_rows, get_executed_plan

MONTHS = [
    None,
    None,
    -(2**63),
    2**63 - 1,
    *range(-40, 20),
    -17,
    -16,
    -16,
    -1,
    0,
    15,
    16,
]
KEYS = [(credit, month) for credit in (None, 1, 2) for month in MONTHS]


def test_counts_composite_keys_with_null_negative_and_extreme_values(spark):
    df = spark.createDataFrame(KEYS, "CREDIT LONG, MONTH LONG")
    expected = [(*key, n_rows) for key, n_rows in Counter(KEYS).items()]
    assert_rows(count_rows_per_key(df, ["credit", "month"]), expected)


def test_duplicate_check_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_TASK_BYTES", 50_000)

    def count_partitions(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id AS row_id",
            "id DIV 4 AS key",
            "array(0D, -0D, double('NaN'), NULL)[int(id % 4)] AS value",
        )
        counts = count_exact_duplicates(df, ["key"])
        assert_rows(counts, [(n_rows, n_rows // 4, n_rows * 3 // 4, n_rows // 2)])
        return int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(counts))[1]
        )

    n_rows = 1000 * spark.sparkContext.defaultParallelism
    assert count_partitions(4 * n_rows) >= 3 * count_partitions(n_rows)


def test_primary_key_check_avoids_shuffling_one_row_per_month(spark):
    df = spark.createDataFrame(KEYS, "credit LONG, month LONG")
    report = check_primary_key(df, ["credit", "month"])
    assert not re.search(
        r"hashpartitioning\(credit#\w+, month#", get_executed_plan(report)
    )
    assert_rows(report, [(213, 75, 12, 26, 3, False)])
