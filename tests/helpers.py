"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
import shutil
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.operators.skew import HOT_GROUP_ROWS_SETTING
from tests.datasets import TABLES

# Exercise large-data code paths on small tables: skew handling, many tasks, no broadcast joins.
LARGE_DATA_CONF = {
    HOT_GROUP_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _sort_key(row):
    exact = [(v is None, v) for v in row if not isinstance(v, float) and v is not None]
    rounded = [float(f"{v:.9g}") for v in row if isinstance(v, float)]
    return [v is None for v in row], exact, rounded


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows in any order, with a 1e-9 float tolerance."""
    actual = sorted(_to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    narrow_columns = [
        name for name, dtype in df.dtypes if dtype in ("int", "float", "void")
    ]
    assert not narrow_columns, f"not 64 bits wide: {narrow_columns}"
    assert_rows(df, _to_tuples(expected))


def assert_near_rank(
    estimate: float, sorted_values: list, probability: float, rank_error: float
) -> None:
    """Assert that the estimate is within the relative ``rank_error`` of the exact quantile."""
    n = len(sorted_values)
    min_rank = max(1, math.floor((probability - rank_error) * n))
    max_rank = min(n, math.ceil((probability + rank_error) * n) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def write_tables(output_dir, schema_dir: str, **tables: list[dict]) -> str:
    """Write Parquet tables using the table schemas in ``schema_dir``. Omitted columns are null."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_table(f"{schema_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_rows_with_ids(column_names: str, rows: list[tuple]) -> list[dict]:
    """Build rows for :func:`write_tables` from space-separated column names, with zero-based row IDs."""
    return [
        dict(zip(column_names.split(), row), row_id=i) for i, row in enumerate(rows)
    ]


def write_feed_batch(
    data: Path, schema_dir: str, batch_name: str, **feeds: list[dict]
) -> None:
    """Add one Parquet file of messages to each feed's source directory."""
    write_tables(data / batch_name, schema_dir, **feeds)
    for feed in feeds:
        feed_dir = data / f"{feed}.parquet"
        feed_dir.mkdir(exist_ok=True)
        shutil.copy(
            data / batch_name / feed_dir.name, feed_dir / f"{batch_name}.parquet"
        )


def column_values(data_dir: str, table: str, column: str) -> list:
    """Return a column's values in ascending order, excluding nulls and NaNs."""
    values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()
    return sorted(value for value in values if value is not None and value == value)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
