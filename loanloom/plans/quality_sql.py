"""DuckDB SQL equivalents of the data quality reports."""

from loanloom.plans import common_sql as sql

_ALLOWED_VALUES = """(
    SELECT table_name, column_name, list(allowed_value) AS allowed
    FROM category_rules WHERE allowed_value IS NOT NULL GROUP BY ALL)"""


def quality_checks_sql(cells_relation: str) -> str:
    """Build the query for missing-value, category and outlier checks on an unpivoted relation."""
    return f"""
        WITH checked AS (FROM {cells_relation}),
        counts AS (
            SELECT table_name, column_name, count(*) AS table_rows,
                   count(*) FILTER (is_null) AS missing,
                   count(*) FILTER (NOT list_contains(allowed, text)) AS invalid_category,
                   count(*) FILTER (q3 > q1 AND number NOT BETWEEN low_fence AND high_fence)
                       AS outlier
            FROM checked LEFT JOIN {_ALLOWED_VALUES} USING (table_name, column_name)
                 LEFT JOIN {sql.fences('checked')} USING (table_name, column_name)
            GROUP BY ALL)
        SELECT table_name, check_name, column_name, n_rows,
               round_even(n_rows / table_rows * 100 * 100, 0) / 100 AS pct,
               check_name = 'invalid_category' OR check_name = 'missing' AND pct >= 50 AS is_warning
        FROM (UNPIVOT counts ON missing, invalid_category, outlier
              INTO NAME check_name VALUE n_rows)
        WHERE n_rows > 0"""


DQ_SUITE = quality_checks_sql(sql.RAW_CELLS)

MISSING_REPORT = f"""
    SELECT table_name, column_name, n_rows AS missing_count, pct AS missing_pct,
           is_warning AS is_high
    FROM ({DQ_SUITE}) WHERE check_name = 'missing'"""

HIGH_MISSING_ALERTS = f"SELECT * EXCLUDE is_high FROM ({MISSING_REPORT}) WHERE is_high"

TOP_MISSING = f"""
    SELECT table_name,
           row_number() OVER (PARTITION BY table_name ORDER BY missing_pct DESC, column_name)
               AS place,
           * EXCLUDE table_name
    FROM ({MISSING_REPORT}) QUALIFY place <= 10"""

MISSING_PATTERNS = f"""
    WITH patterns AS (
        SELECT max(number) FILTER (column_name = 'target') AS target,
               coalesce(list(column_name ORDER BY column_name)
                   FILTER (is_null AND column_name NOT IN ('sk_id_curr', 'target')), []) AS names
        FROM {sql.cells('application_train')} GROUP BY row_id)
    SELECT coalesce(array_to_string(names, ','), '') AS missing_columns, len(names) AS n_columns,
           count(*) AS n_rows, count(*) FILTER (target IN (0, 1)) AS n_labelled,
           avg(target) FILTER (target IN (0, 1)) AS default_rate
    FROM patterns GROUP BY names"""

INVALID_CATEGORIES = f"""
    SELECT table_name, column_name, n_rows AS invalid_count
    FROM ({DQ_SUITE}) WHERE check_name = 'invalid_category'"""

INVALID_CELLS = f"""
    FROM {sql.RAW_CELLS} JOIN {_ALLOWED_VALUES} USING (table_name, column_name)
    WHERE NOT list_contains(allowed, text)"""

INVALID_CATEGORY_VALUES = f"""
    SELECT table_name, column_name, text AS invalid_value, count(*) AS n_rows,
           min(row_id) AS first_row_id
    FROM ({INVALID_CELLS}) GROUP BY ALL"""

COLUMN_PROFILE = f"""
    SELECT table_name, column_name, count(*) FILTER (NOT is_null) AS n_values,
           count(*) FILTER (is_null) AS n_null,
           count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
           median(number) AS median_value, stddev_samp(number) AS std_dev,
           first(text ORDER BY n_equal DESC, text) AS top_value,
           nullif(max(n_equal), 0) AS top_rows
    FROM (SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS n_equal
          FROM {sql.RAW_CELLS})
    GROUP BY ALL"""

PREVIEW = f"FROM {sql.nan_to_null('application_train')} ORDER BY row_id LIMIT 2"
