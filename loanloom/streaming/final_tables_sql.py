"""DuckDB reference queries for the final state of each streaming job, computed over the full feeds."""

from loanloom.plans import common_sql as sql
from loanloom.plans.deliveries_sql import PARSED_RECORDS_CTE, bigint_field, text_field
from loanloom.plans.incremental_sql import LATEST_STATUS_UPDATES

_MESSAGES = "(SELECT DISTINCT * FROM application_feed)"
_CHANGES = "(SELECT DISTINCT * FROM bureau_changes)"

STREAM_CLEAN_APPLICATIONS = f"FROM {sql.clean_values(_MESSAGES)}"

STREAM_BUREAU_LOOKUP = f"""
    SELECT event_id, sk_id_curr,
           (sk_id_curr IN (SELECT sk_id_curr FROM application_train
                           UNION SELECT sk_id_curr FROM application_test)) IS TRUE AS is_known,
           count(sk_id_bureau) AS n_credits, count(*) FILTER (credit_active = 'Active') AS n_active,
           count(*) FILTER (days_overdue > 0) AS n_overdue, coalesce(sum(amt_debt), 0) AS total_debt
    FROM {_MESSAGES} LEFT JOIN {sql.DEDUPED_CREDITS} USING (sk_id_curr) GROUP BY event_id, sk_id_curr"""

STREAM_QUALITY_WINDOWS = f"""
    WITH messages AS (SELECT event_id AS row_id, * FROM {_MESSAGES} WHERE submitted_at IS NOT NULL),
    rules AS (
        SELECT column_name, list(allowed_value) AS allowed FROM category_rules
        WHERE table_name = 'application_test' AND allowed_value IS NOT NULL GROUP BY ALL)
    SELECT time_bucket(INTERVAL 10 MINUTE, submitted_at) AS window_start, column_name,
           count(*) AS n_events, count(*) FILTER (is_null) AS n_missing,
           count(*) FILTER (NOT list_contains(allowed, text)) AS n_invalid,
           n_invalid > 0 OR 2 * n_missing >= n_events AS is_warning
    FROM {sql.cells('messages')} JOIN messages USING (row_id) LEFT JOIN rules USING (column_name)
    WHERE column_name NOT IN ('event_id', 'received_at', 'submitted_at')
    GROUP BY 1, 2 HAVING n_missing + n_invalid > 0"""

STREAM_CSV_INGEST = f"""{PARSED_RECORDS_CTE}
    SELECT record_id, file_id, {bigint_field('sk_id_bureau')} AS sk_id_bureau,
           {bigint_field('months_balance')} AS months_balance, {sql.CLEAN_STATUS} AS status
    FROM (SELECT *, {text_field("'status'")} AS status FROM records)
    WHERE outcome = 'readable' AND table_name = 'bureau_balance'"""

STREAM_BALANCE_UPSERT = LATEST_STATUS_UPDATES

STREAM_OVERDUE_ALERTS = f"""
    SELECT change_id, sk_id_bureau, sk_id_curr, changed_at, days_overdue,
           lag(change_id) OVER credit AS previous_change_id
    FROM {_CHANGES}
    WHERE change_type IN ('I', 'U') AND sk_id_bureau IS NOT NULL AND changed_at IS NOT NULL
          AND days_overdue IS NOT NULL
    WINDOW credit AS (PARTITION BY sk_id_bureau ORDER BY changed_at, change_id)
    QUALIFY days_overdue > 0 AND lag(days_overdue, 1, 0) OVER credit <= 0"""

STREAM_CHANGES_AFTER_APPLICATION = f"""
    SELECT event_id, sk_id_curr, submitted_at, count(*) AS n_changes,
           count(*) FILTER (days_overdue > 0) AS n_overdue, min(changed_at) AS first_changed_at
    FROM {_MESSAGES} JOIN {_CHANGES} USING (sk_id_curr)
    WHERE change_type IN ('I', 'U', 'D') AND changed_at >= submitted_at
          AND changed_at < submitted_at + INTERVAL 24 HOUR
    GROUP BY ALL"""
