"""DuckDB SQL equivalents of the source system diagnostics."""

from loanloom.plans import common_sql as sql
from loanloom.plans.diagnostics import PLAUSIBILITY_RULES
from loanloom.plans.quality_sql import INVALID_CATEGORY_VALUES

IMPLAUSIBLE_VALUES = "FROM " + sql.union(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS n_rows,
               round_even(count(*) / (SELECT count(*) FROM {table}) * 100 * 100, 0) / 100 AS pct,
               min(row_id) AS first_row_id
        FROM {sql.nan_to_null(table)} WHERE {is_violated} HAVING count(*) > 0"""
    for table, rules in PLAUSIBILITY_RULES.items()
    for rule, (_, is_violated) in rules.items()
)

CATEGORY_REPAIR_SUGGESTIONS = f"""
    WITH candidates AS (
        SELECT i.table_name, i.column_name, invalid_value, n_rows,
               list(DISTINCT allowed_value)
                   FILTER (lower(allowed_value) = lower(trim(invalid_value, ' '))) AS same,
               list(DISTINCT allowed_value) FILTER (allowed_value IS NOT NULL) AS longer
        FROM ({INVALID_CATEGORY_VALUES}) i LEFT JOIN category_rules r
             ON i.table_name = r.table_name AND i.column_name = r.column_name
             AND starts_with(lower(allowed_value), nullif(lower(trim(invalid_value, ' ')), ''))
        GROUP BY ALL)
    SELECT * EXCLUDE (same, longer),
           CASE WHEN len(same) = 1 THEN same[1] WHEN len(longer) = 1 THEN longer[1]
           END AS suggestion,
           CASE WHEN len(same) = 1 THEN 'case_or_spaces' WHEN len(longer) = 1 THEN 'cut'
           END AS mistake
    FROM candidates"""

FEED_DELIVERY_REPORT = "FROM " + sql.union(
    f"""SELECT '{feed}' AS table_name, received_at::DATE AS received_on, count(*) AS n_messages,
               sum(n_copies - 1)::BIGINT AS n_redelivered, count(*) - count(delay) AS n_undated,
               count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 600) AS n_late,
               median(delay) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay
        FROM (SELECT *, (epoch_us(received_at) - epoch_us({event_time})) / 1e6 AS delay,
                     count(*) AS n_copies
              FROM {feed} GROUP BY ALL)
        GROUP BY received_on"""
    for feed, event_time in (
        ("application_feed", "submitted_at"),
        ("bureau_changes", "changed_at"),
        ("balance_updates", "reported_at"),
    )
)
