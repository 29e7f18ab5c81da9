"""DuckDB SQL equivalents of the incremental loads, computed over the full feeds."""

from loanloom.plans import common_sql as sql

APPLICATION_INCREMENTAL_LOAD = f"""
    WITH firsts AS (
        FROM {sql.union(['FROM application_test', 'FROM application_feed'])}
        WHERE sk_id_curr IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sk_id_curr ORDER BY row_id NULLS LAST, received_at, event_id) = 1)
    SELECT sk_id_curr, firsts.event_id, c.code_gender, c.days_employed, flag_unemployed,
           c.amt_income_total, c.amt_credit, c.amt_annuity
    FROM {sql.clean_values('firsts')} c JOIN firsts USING (sk_id_curr)"""

CHANGE_EVENTS_CTE = f"""
    WITH old AS (SELECT * EXCLUDE row_id FROM {sql.DEDUPED_CREDITS}),
    events AS (
        SELECT *, 'I' AS change_type FROM old
        UNION ALL BY NAME
        SELECT DISTINCT * FROM {sql.nan_to_null('bureau_changes')}
        WHERE sk_id_bureau IS NOT NULL AND changed_at IS NOT NULL
              AND change_type IN ('I', 'U', 'D'))"""

BUREAU_UPSERT = f"""{CHANGE_EVENTS_CTE}
    SELECT * EXCLUDE (change_type, received_at, changed_at) FROM events
    QUALIFY change_type <> 'D' AND row_number() OVER (
        PARTITION BY sk_id_bureau ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""

_SNAPSHOT_CELLS = sql.unpivot_tables(
    {side: f"(SELECT sk_id_bureau AS row_id, * FROM {side})" for side in ("old", "new")}
)

BUREAU_REFRESH_DIFF = f"""{CHANGE_EVENTS_CTE},
    new AS (SELECT * EXCLUDE change_id FROM ({BUREAU_UPSERT})),
    differing AS (
        SELECT row_id AS sk_id_bureau, IF(count(*) = 2, column_name, NULL) AS name,
               CASE WHEN count(*) = 2 THEN 'changed' WHEN min(table_name) = 'new' THEN 'added'
                    ELSE 'removed' END AS difference
        FROM {_SNAPSHOT_CELLS} GROUP BY row_id, column_name
        HAVING count(DISTINCT row(text, number)) = count(*))
    SELECT sk_id_bureau, difference, string_agg(name, ',' ORDER BY name) AS changed_columns,
           nullif(count(name), 0) AS n_changed
    FROM differing GROUP BY ALL"""

BUREAU_VERSION_HISTORY = f"""{CHANGE_EVENTS_CTE},
    effective AS (
        SELECT *, IF(change_type = 'D', NULL, row(credit_active, days_overdue, amt_debt)) AS state
        FROM events
        QUALIFY state IS DISTINCT FROM lag(state) OVER (
            PARTITION BY sk_id_bureau ORDER BY changed_at NULLS FIRST, change_id))
    SELECT sk_id_bureau, count(state) OVER credit AS version_no, credit_active, days_overdue,
           amt_debt, changed_at AS valid_from, lead(changed_at) OVER credit AS valid_to,
           valid_to IS NULL AS is_current
    FROM effective
    WINDOW credit AS (PARTITION BY sk_id_bureau ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_type <> 'D'"""

LATEST_STATUS_UPDATES = f"""
    SELECT sk_id_bureau, months_balance, {sql.CLEAN_STATUS} AS status, reported_at, update_id
    FROM balance_updates
    WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau, months_balance ORDER BY reported_at DESC, update_id DESC) = 1"""

BALANCE_MONTH_MERGE = f"""
    SELECT months_balance, coalesce(u.status, m.status) AS status, count(*) AS n_rows,
           count(*) FILTER (m.status IS NULL) AS n_inserted,
           count(*) FILTER (m.status <> u.status) AS n_changed
    FROM {sql.MONTHLY_STATUSES} m FULL JOIN ({LATEST_STATUS_UPDATES}) u USING (sk_id_bureau, months_balance)
    GROUP BY 1, 2"""
