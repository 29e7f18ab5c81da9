"""DuckDB reference queries for the cleaning jobs, individual steps and audits."""

from loanloom.plans import common_sql as sql

CLEAN_APPLICATION_TRAIN = f"FROM {sql.CLEAN_TRAIN}"
CLEAN_APPLICATION_TEST = f"FROM {sql.clean_tables()['application_test']}"
CLEAN_BUREAU = f"FROM {sql.clean_tables()['bureau']}"
CLEAN_BUREAU_BALANCE = f"FROM {sql.clean_tables()['bureau_balance']}"

FIT_QUANTILE_CAPS = "FROM " + sql.union(
    f"""SELECT '{c}' AS column_name, {sql.cap(c)} AS cap, count(*) AS n_values,
               count(*) FILTER ({c} > {sql.cap(c)}) AS n_above
        FROM application_train WHERE NOT isnan({c}) HAVING count(*) > 0"""
    for c in sql.AMOUNT_COLUMNS
)

DEDUP_KEEP_FIRST = """
    SELECT *, count(*) OVER pair - 1 AS n_dropped FROM bureau_balance
    WINDOW pair AS (PARTITION BY sk_id_bureau, months_balance)
    QUALIFY row_id = min(row_id) OVER pair"""

_TRAIN = sql.nan_to_null("application_train")

FILL_CATEGORY = (
    f"SELECT * REPLACE (coalesce(code_gender, 'XNA') AS code_gender) FROM {_TRAIN}"
)
FLAG_SENTINEL = f"""
    SELECT *, IF(days_employed = 365243, 1, 0)::BIGINT AS flag_unemployed FROM {_TRAIN}"""
REPLACE_SENTINEL = f"""
    SELECT * REPLACE (IF(days_employed = 365243, 0, days_employed) AS days_employed)
    FROM {_TRAIN}"""
CAP_AT_QUANTILE = f"FROM {sql.cap_amounts('application_train')}"
APPLY_FITTED_CAPS = f"FROM {sql.cap_amounts('application_test')}"
FILL_NUMERIC = f"FROM {sql.fill_numeric_nulls(_TRAIN)}"
FILL_ALL = f"FROM {sql.fill_all_nulls('application_test')}"
COERCE_TO_DOMAIN = (
    f"SELECT * REPLACE ({sql.CLEAN_STATUS} AS status) FROM balance_updates"
)

TABLE_SHAPE = "FROM " + sql.union(
    f"""SELECT '{name}' AS table_name,
               (SELECT count(*) FROM {name}) AS raw_rows,
               (SELECT count(*) - 1 FROM (DESCRIBE {name})) AS raw_cols,
               (SELECT count(*) FROM {cleaned}) AS clean_rows,
               (SELECT count(*) - 1 FROM (DESCRIBE FROM {cleaned})) AS clean_cols"""
    for name, cleaned in sql.clean_tables().items()
)

_RETAINED_ROW_IDS = sql.union(
    f"SELECT '{name}' AS table_name, min(row_id) AS row_id FROM {name} GROUP BY sk_id_curr"
    for name in sql.SOURCE_TABLES[:2]
)

CLEANING_CHANGE_AUDIT = f"""
    WITH marked AS (
        SELECT c.*, cap, starts_with(table_name, 'application') AS is_application,
               (table_name, row_id) IN (FROM {_RETAINED_ROW_IDS}) AS survives
        FROM {sql.RAW_CELLS} c LEFT JOIN ({FIT_QUANTILE_CAPS}) USING (column_name)),
    changes AS (
        SELECT table_name, column_name, number - cap AS excess, unnest([
            IF(is_application AND column_name = 'code_gender' AND is_null, 'fill_category', NULL),
            IF(is_application AND column_name = 'days_employed' AND number = 365243,
               'replace_sentinel', NULL),
            IF(is_application AND number > cap, 'cap', NULL),
            IF(is_application AND column_name = 'sk_id_curr' AND NOT survives,
               'drop_duplicate', NULL),
            IF(is_null AND (table_name = 'bureau'
                            OR survives AND data_type <> 'varchar' AND column_name <> 'target'),
               'fill_zero', NULL),
            IF(column_name = 'status' AND NOT regexp_full_match(coalesce(text, ''), '[CX0-5]'),
               'coerce_status', NULL)]) AS rule_name
        FROM marked)
    SELECT table_name, column_name, rule_name, count(*) AS n_changed,
           sum(excess) FILTER (rule_name = 'cap') AS amount_removed
    FROM changes WHERE rule_name IS NOT NULL GROUP BY ALL"""

CLEANING_EFFECT_REPORT = f"""
    WITH stages AS (FROM {sql.unpivot_tables({'raw': 'application_train', 'clean': sql.CLEAN_TRAIN})})
    SELECT table_name AS stage, column_name, count(number) AS n_values,
           count(*) FILTER (number = 0) AS n_zero, avg(number) AS mean_value,
           stddev_samp(number) AS std_dev,
           count(*) FILTER (q3 > q1 AND number NOT BETWEEN low_fence AND high_fence) AS n_outliers
    FROM stages LEFT JOIN {sql.fences('stages')} USING (table_name, column_name)
    WHERE data_type <> 'varchar' AND column_name NOT IN ('sk_id_curr', 'target', 'flag_unemployed')
    GROUP BY ALL"""
