"""DuckDB SQL equivalents of the credit history jobs."""

from loanloom.plans import common_sql as sql

CREDIT_HISTORY_SUMMARY = f"""
    SELECT sk_id_bureau, count(*) AS n_months, min(months_balance) AS first_month,
           max(months_balance) AS last_month, arg_max(status, months_balance) AS latest_status,
           count(*) FILTER (band >= 1) AS n_arrears, count(*) FILTER (status = 'X') AS n_unknown,
           max(band) AS worst_status, max(months_balance) FILTER (band >= 1) AS last_arrears_month
    FROM {sql.MONTHLY_STATUSES} GROUP BY sk_id_bureau"""

BALANCE_HISTORY_GAPS = f"""
    SELECT sk_id_bureau,
           lag(months_balance) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) + 1
               AS gap_start,
           months_balance - 1 AS gap_end, gap_end - gap_start + 1 AS n_months
    FROM {sql.MONTHLY_STATUSES} QUALIFY n_months > 0"""

ARREARS_SPELLS = f"""
    WITH months AS {sql.MONTHLY_STATUSES},
    spells AS (
        SELECT sk_id_bureau, min(months_balance) AS start_month, max(months_balance) AS end_month,
               count(*) AS n_months, max(band) AS worst_status
        FROM (SELECT *, rank() OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS place
              FROM months WHERE band >= 1)
        GROUP BY sk_id_bureau, months_balance - place)
    SELECT s.*, CASE m.status WHEN '0' THEN 'cured' WHEN 'C' THEN 'closed'
                              WHEN 'X' THEN 'unknown' ELSE 'unreported' END AS outcome
    FROM spells s LEFT JOIN months m
         ON m.sk_id_bureau = s.sk_id_bureau AND m.months_balance = s.end_month + 1"""

ROLLING_ARREARS = f"""
    WITH months AS {sql.MONTHLY_STATUSES}
    SELECT a.sk_id_bureau, a.months_balance, a.status, count(*) AS n_reported,
           count(*) FILTER (b.band >= 1) AS n_arrears, max(b.band) AS worst_status
    FROM months a JOIN months b ON a.sk_id_bureau = b.sk_id_bureau
         AND b.months_balance BETWEEN a.months_balance - 11 AND a.months_balance
    GROUP BY ALL"""

STATUS_ROLL_RATES = f"""
    WITH months AS {sql.MONTHLY_STATUSES}
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS n_moves,
           count(DISTINCT a.sk_id_bureau) AS n_credits,
           count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS roll_rate
    FROM months a JOIN months b
         ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1
    GROUP BY a.status, b.status"""

STATUS_PROJECTION = f"""
    WITH RECURSIVE statuses AS (SELECT unnest(['C', 'X', '0', '1', '2', '3', '4', '5']) AS status),
    seen AS ({STATUS_ROLL_RATES}),
    rates AS (
        SELECT a.status, b.status AS next_status,
               IF(a.status IN (SELECT from_status FROM seen), coalesce(roll_rate, 0),
                  (a.status = b.status)::DOUBLE) AS rate
        FROM (statuses a JOIN statuses b ON true)
             LEFT JOIN seen ON from_status = a.status AND to_status = b.status),
    mix AS (
        SELECT 0::BIGINT AS months_ahead, status, count(latest_status)::DOUBLE AS expected_credits
        FROM statuses LEFT JOIN ({CREDIT_HISTORY_SUMMARY}) ON latest_status = status
        GROUP BY status
        UNION ALL
        SELECT months_ahead + 1, next_status, sum(expected_credits * rate)
        FROM mix JOIN rates USING (status) WHERE months_ahead < 24 GROUP BY ALL)
    FROM mix"""

CREDIT_STATUS_CONFLICTS = f"""
    SELECT sk_id_bureau, sk_id_curr, latest_month, latest_status,
           CASE WHEN credit_active = 'Closed' AND latest_status <> 'C' THEN 'closed_but_running'
                WHEN credit_active = 'Active' AND latest_status = 'C' THEN 'active_but_closed'
           END AS conflict
    FROM {sql.DEDUPED_CREDITS} JOIN (
        SELECT sk_id_bureau, max(months_balance) AS latest_month,
               arg_max(status, months_balance) AS latest_status
        FROM {sql.MONTHLY_STATUSES} WHERE status <> 'X' GROUP BY ALL) USING (sk_id_bureau)
    WHERE conflict IS NOT NULL"""

VINTAGE_CURVES = f"""
    SELECT credit_type, months_balance - opened AS age_months, count(*) AS n_credits,
           count(*) FILTER (first_late <= months_balance) AS n_ever_late,
           n_ever_late / n_credits AS ever_late_rate
    FROM {sql.DEDUPED_CREDITS} JOIN (
        SELECT *, min(months_balance) OVER credit AS opened,
               min(months_balance) FILTER (band >= 1) OVER credit AS first_late
        FROM {sql.MONTHLY_STATUSES} WINDOW credit AS (PARTITION BY sk_id_bureau)) USING (sk_id_bureau)
    GROUP BY 1, 2"""
