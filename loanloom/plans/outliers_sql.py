"""DuckDB SQL equivalents of the exact outlier reports."""

from loanloom.plans import common_sql as sql

IQR_FENCES = f"""
    WITH raw AS (FROM {sql.RAW_CELLS})
    SELECT f.*, count(*) FILTER (number < low_fence) AS n_below,
           count(*) FILTER (number > high_fence) AS n_above
    FROM raw JOIN {sql.fences('raw')} f USING (table_name, column_name)
    WHERE q3 > q1 GROUP BY ALL"""

IQR_OUTLIER_COUNTS = f"""
    SELECT table_name, column_name, n_below + n_above AS outlier_count
    FROM ({IQR_FENCES}) WHERE outlier_count > 0"""

OUTLIER_ROWS = f"""
    WITH raw AS (FROM {sql.RAW_CELLS}),
    ids AS (
        SELECT table_name, row_id, number::BIGINT AS sk_id_curr
        FROM raw WHERE column_name = 'sk_id_curr')
    SELECT table_name, row_id, column_name, sk_id_curr, number AS amount,
           IF(number < low_fence, 'low', 'high') AS side,
           IF(number < low_fence, low_fence, high_fence) AS fence
    FROM raw JOIN {sql.fences('raw')} USING (table_name, column_name)
         JOIN ids USING (table_name, row_id)
    WHERE starts_with(column_name, 'amt_') AND q3 > q1
          AND number NOT BETWEEN low_fence AND high_fence"""
