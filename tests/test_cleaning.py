import logging
from decimal import Decimal

import pytest

from loanloom.operators import cleaning as rules
from loanloom.operators.dedup import keep_first
from loanloom.plans import cleaning
from loanloom.recipe import BALANCE, BUREAU, TEST, TRAIN
from tests.helpers import assert_rows, get_executed_plan, run_sql

NAN = float("nan")


def test_capping_skips_missing_and_below_cap_values(spark):
    df = spark.createDataFrame([(None,), (NAN,), (-5.0,), (9.0,)], "amount DOUBLE")
    capped = rules.apply_caps(df, {"amount": 2.0, "absent": 1.0})
    assert_rows(capped, [(None,), (None,), (-5.0,), (2.0,)])


def test_null_filling_preserves_types_and_special_column_names(spark):
    schema = "`a.b` INT, `c``d` FLOAT, e DECIMAL(5, 2), f STRING, g BOOLEAN, h DATE"
    df = spark.createDataFrame([(None, NAN, None, None, None, None)], schema)
    assert rules.fill_all(df).dtypes == df.dtypes
    assert_rows(rules.fill_all(df), [(0, 0.0, Decimal(0), "0", False, None)])
    assert_rows(
        rules.fill_numeric(df, exclude=["e"]), [(0, 0.0, None, None, None, None)]
    )


def test_rules_for_missing_columns_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, 7, None)], "row_id LONG, sk_id_curr LONG, other DOUBLE"
    )
    assert_rows(
        cleaning.clean_applications(df, cleaning.fit_amount_caps(df)), [(1, 7, 0.0)]
    )
    assert cleaning.coerce_status(df).columns == df.columns


def test_clean_applications_requires_key_column(spark):
    with pytest.raises(ValueError, match="sk_id_curr"):
        cleaning.clean_applications(spark.range(1).toDF("row_id"), {})


def test_coerce_status_preserves_valid_numeric_statuses(spark):
    df = spark.createDataFrame([(0,), (5,), (6,)], "status LONG")
    assert_rows(cleaning.coerce_status(df), [("0",), ("5",), ("X",)])


def test_dropped_duplicate_count_is_logged(spark, tiny_dir, caplog):
    query = "SELECT count(*) - count(DISTINCT row(sk_id_curr)) FROM application_train"
    with caplog.at_level(logging.WARNING):
        cleaning.clean_application_train(spark, tiny_dir)
    assert f"dropped {run_sql(tiny_dir, query)[0][0]} rows" in caplog.text


def test_stored_caps_are_not_refitted(spark, tiny_dir, sample_dir, tmp_path):
    cleaning.clean_application_train(spark, tiny_dir, str(tmp_path))
    stored_caps = cleaning.load_caps(spark, f"{tmp_path}/caps")
    assert len(stored_caps) == 3
    assert cleaning.load_or_fit_caps(spark, sample_dir, str(tmp_path)) == stored_caps


def test_keep_first_partially_deduplicates_hot_key_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "1000 - id AS row_id", "7 + id DIV 1000 AS key"
    )
    assert "Partial" in get_executed_plan(keep_first(df, ["key"])).split("Exchange")[1]
    assert_rows(keep_first(df, ["key"]), [(1, 7)])
