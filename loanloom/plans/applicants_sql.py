"""DuckDB reference queries for the jobs that join applicants to their credits."""

from loanloom.plans import common_sql as sql

_APPLICANTS = sql.union(
    f"""SELECT '{name}' AS table_name, * FROM {sql.deduplicate(name, 'sk_id_curr')}
        WHERE sk_id_curr IS NOT NULL""" for name in sql.SOURCE_TABLES[:2]
)

APPLICANT_CREDIT_PROFILE = f"""
    WITH held AS (FROM {_APPLICANTS} LEFT JOIN {sql.DEDUPED_CREDITS} USING (sk_id_curr)),
    credits AS (
        SELECT table_name, sk_id_curr, target, count(sk_id_bureau) AS n_credits,
               count(*) FILTER (credit_active = 'Active') AS n_active,
               coalesce(sum(amt_granted), 0) AS total_granted,
               coalesce(sum(amt_debt), 0) AS total_debt, max(days_opened) AS last_opened
        FROM held GROUP BY ALL),
    months AS (
        SELECT table_name, sk_id_curr, count(months_balance) AS n_months,
               count(*) FILTER (band >= 1) AS n_arrears, max(band) AS worst_status
        FROM held LEFT JOIN {sql.MONTHLY_STATUSES} USING (sk_id_bureau) GROUP BY ALL)
    FROM credits JOIN months USING (table_name, sk_id_curr)"""

DEFAULT_RATE_BY_HISTORY = "FROM " + sql.union(
    f"""SELECT '{lookback}' AS lookback, history, {sql.DEFAULT_RATE}
        FROM (SELECT target, IF(count(sk_id_bureau) = 0, 'no_credit',
                         coalesce((max(band) FILTER ({month_filter}))::VARCHAR, 'no_status')) AS history
              FROM {_APPLICANTS} LEFT JOIN {sql.DEDUPED_CREDITS} USING (sk_id_curr)
                   LEFT JOIN {sql.MONTHLY_STATUSES} USING (sk_id_bureau)
              WHERE target IN (0, 1) GROUP BY sk_id_curr, target)
        GROUP BY history"""
    for lookback, month_filter in (
        ("all", "true"),
        ("last_12", "months_balance BETWEEN -11 AND 0"),
    )
)
