"""DuckDB SQL equivalents of the point-in-time reports, using range joins on record versions."""

from loanloom.plans.incremental_sql import CHANGE_EVENTS_CTE

_VERSIONS_CTE = f"""{CHANGE_EVENTS_CTE},
    versions AS (
        SELECT *, coalesce(changed_at, '-infinity') AS valid_from,
               coalesce(lead(changed_at) OVER credit, 'infinity') AS valid_to,
               IF(change_type = 'D', NULL, {{'credit_type': credit_type,
                   'active': (credit_active = 'Active') IS TRUE,
                   'overdue': (days_overdue > 0) IS TRUE}}) AS state,
               lag(state) OVER credit AS state_before
        FROM events
        WINDOW credit AS (PARTITION BY sk_id_bureau ORDER BY changed_at NULLS FIRST, change_id))"""

_METRIC_AGGREGATES = """count(state) AS n_credits, count(*) FILTER (state.active) AS n_active,
    count(*) FILTER (state.overdue) AS n_overdue"""

CREDIT_RECORD_AT_SUBMISSION = f"""{_VERSIONS_CTE}
    SELECT event_id, a.sk_id_curr, submitted_at, {_METRIC_AGGREGATES}
    FROM (SELECT DISTINCT * FROM application_feed) a LEFT JOIN versions v
         ON a.sk_id_curr = v.sk_id_curr AND valid_from <= submitted_at AND submitted_at < valid_to
    WHERE a.sk_id_curr IS NULL OR submitted_at IS NOT NULL GROUP BY ALL
    UNION SELECT event_id, sk_id_curr, submitted_at, NULL, NULL, NULL
    FROM application_feed WHERE sk_id_curr IS NOT NULL AND submitted_at IS NULL"""

DAILY_PORTFOLIO = f"""{_VERSIONS_CTE},
    calendar AS (
        SELECT unnest(generate_series(
            min(changed_at::DATE), max(changed_at::DATE), INTERVAL 1 DAY))::DATE AS day
        FROM versions WHERE state IS DISTINCT FROM state_before
        UNION ALL SELECT NULL),
    days AS (FROM (SELECT DISTINCT credit_type FROM versions WHERE state IS NOT NULL), calendar)
    SELECT d.credit_type, day, {_METRIC_AGGREGATES}
    FROM days d LEFT JOIN versions v ON d.credit_type IS NOT DISTINCT FROM v.credit_type
         AND IF(day IS NULL, changed_at IS NULL, valid_from::DATE <= day AND day < valid_to::DATE)
    GROUP BY ALL"""
