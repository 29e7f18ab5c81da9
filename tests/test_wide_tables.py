"""Tests for wide application tables with 100+ columns, most of them not declared in the recipe."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom import recipe
from loanloom.plans import cleaning, cleaning_sql, quality, quality_sql
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def wide_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wide")
    rng = np.random.default_rng(5)
    for name in recipe.APPLICATION_TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        for i in range(90):
            values = rng.lognormal(size=len(table))
            null_mask = rng.random(len(table)) < i / 100
            table = table.append_column(f"extra_{i}", pa.array(values, mask=null_mask))
        pq.write_table(table, data_dir / f"{name}.parquet")
    for name in (recipe.BUREAU, recipe.BALANCE, recipe.RULES_TABLE):
        shutil.copy(f"{tiny_dir}/{name}.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "job, query",
    [
        (cleaning.clean_application_train, cleaning_sql.CLEAN_APPLICATION_TRAIN),
        (quality.dq_suite, quality_sql.DQ_SUITE),
        (quality.missing_patterns, quality_sql.MISSING_PATTERNS),
    ],
    ids=["cleaning", "checks", "patterns"],
)
def test_all_columns_are_processed_by_data_type(spark, wide_dir, job, query):
    assert_matches_sql(job(spark, wide_dir), wide_dir, query)
