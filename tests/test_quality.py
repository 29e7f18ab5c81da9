import re

import pytest

from loanloom.operators import quality
from loanloom.operators.outliers import fit_fences
from loanloom.recipe import BALANCE, BUREAU, CATEGORY_RULES, PRIMARY_KEYS, TRAIN
from tests.helpers import assert_rows, get_executed_plan, settings


def test_missing_threshold_applies_to_rounded_percentage(spark):
    df = spark.range(100_000).selectExpr("IF(id < 49996, double('nan'), 1) AS x")
    assert_rows(quality.check_missing(df), [("x", 49996, 50.0, True)])


def test_allowed_values_support_special_characters(spark):
    allowed = ["it's", "a\\b", "${spark.master}", "x\ny", "100%", "\\u0041"]
    df = spark.createDataFrame([(value,) for value in [*allowed, "A"]], "kind STRING")
    assert_rows(quality.check_categories(df, {"kind": allowed}), [("kind", 1)])


def test_no_outliers_when_iqr_is_zero(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (1,), (1000,)], "x LONG")
    assert_rows(quality.check_outliers(df), [])


def test_all_three_quality_checks_share_one_scan(spark, tiny_dir):
    train = spark.read.parquet(f"{tiny_dir}/{TRAIN}.parquet")
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_executed_plan(quality.quality_findings(train, CATEGORY_RULES[TRAIN]))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = re.findall(r"(\w+)#", ",".join(scans))
    assert len(scans) == 1 and "row_id" not in columns
