"""DuckDB SQL equivalents of the load validation reports."""

from loanloom.plans import common_sql as sql
from loanloom.plans.quality_sql import INVALID_CELLS


def _load_outcomes_sql(table: str, has_parent: str = "true") -> str:
    keys = sql.PRIMARY_KEYS[table]
    return f"""(
        SELECT '{table}' AS table_name, *,
               CASE WHEN {' + '.join(keys)} IS NULL THEN 'null_key'
                    WHEN row_id > min(row_id) OVER (PARTITION BY {', '.join(keys)})
                        THEN 'duplicate_key'
                    WHEN {has_parent} THEN 'loaded' ELSE 'orphan' END AS outcome
        FROM {table})"""


_CREDIT_OUTCOMES = _load_outcomes_sql(
    "bureau",
    """sk_id_curr IN (SELECT sk_id_curr FROM application_train
                      UNION SELECT sk_id_curr FROM application_test)""",
)
_ALL_OUTCOMES = (
    _load_outcomes_sql("application_train"),
    _load_outcomes_sql("application_test"),
    _CREDIT_OUTCOMES,
    _load_outcomes_sql(
        "bureau_balance",
        f"sk_id_bureau IN (SELECT sk_id_bureau FROM {_CREDIT_OUTCOMES} WHERE outcome = 'loaded')",
    ),
)

KEYED_WAREHOUSE_LOAD = f"""
    SELECT table_name, outcome, count(*) AS n_rows, min(row_id) AS first_row_id,
           max(row_id) AS last_row_id
    FROM {sql.union(_ALL_OUTCOMES)} GROUP BY ALL"""

_APPLICATIONS = sql.union(
    f"SELECT '{t}' AS table_name, * FROM {t}" for t in sql.SOURCE_TABLES[:2]
)

APPLICATION_QUARANTINE = f"""
    WITH applications AS (
        SELECT *, min(row_id) OVER (PARTITION BY table_name, sk_id_curr) AS first_row
        FROM {_APPLICATIONS}),
    problems AS (
        SELECT table_name, row_id, 'invalid:' || column_name AS reason FROM ({INVALID_CELLS})
        UNION ALL
        SELECT table_name, row_id, unnest([
            CASE WHEN sk_id_curr IS NULL THEN 'null_key'
                 WHEN row_id > first_row THEN 'duplicate_key' END,
            IF(table_name = 'application_test' OR target IN (0, 1), NULL, 'bad_target')])
        FROM applications)
    SELECT table_name, row_id, sk_id_curr, string_agg(reason, ',' ORDER BY reason) AS reasons,
           count(*) AS n_reasons
    FROM applications JOIN problems USING (table_name, row_id)
    WHERE reason IS NOT NULL GROUP BY ALL"""

LOAD_BATCH_LEDGER = "FROM " + sql.union(
    f"""SELECT '{name}' AS table_name, batch_no, count(*) OVER () AS n_batches,
               count(*) AS batch_rows,
               (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS rows_so_far,
               (sum(count(*)) OVER ())::BIGINT AS total_rows, min(row_id) AS first_row_id,
               max(row_id) AS last_row_id
        FROM (SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 10000 + 1 AS batch_no
              FROM {name})
        GROUP BY batch_no""" for name in sql.SOURCE_TABLES
)
