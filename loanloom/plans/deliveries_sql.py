"""DuckDB SQL equivalents of the CSV delivery jobs."""

from loanloom.plans import common_sql as sql
from loanloom.plans.deliveries import APPLICATION_TYPES

_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

PARSED_RECORDS_CTE = f"""
    WITH texts AS (
        SELECT *, record_id = min(record_id) OVER (PARTITION BY table_name, file_id) AS is_header,
               IF(is_header AND record_text[1] = chr(65279), record_text[2:], record_text) AS body
        FROM csv_records),
    split AS (
        SELECT *, regexp_full_match(body, ' *') AS is_blank,
               IF(regexp_full_match(body, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
                  [IF(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
                   FOR f IN regexp_extract_all(body || ',', '{_FIELD_PATTERN},')], NULL) AS fields
        FROM texts),
    headers AS (
        SELECT table_name, file_id,
               IF(is_blank OR fields IS NULL, [], [lower(f) FOR f IN fields]) AS names
        FROM split WHERE is_header),
    file_columns AS (
        SELECT DISTINCT table_name, file_id, column_name,
               list_position(names, column_name)::BIGINT AS place
        FROM (SELECT *, unnest(names) AS column_name FROM headers)),
    records AS (
        SELECT *, CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
                       WHEN fields IS NULL THEN 'bad_quoting'
                       WHEN len(fields) > len(names) THEN 'too_long' ELSE 'readable' END AS outcome
        FROM split JOIN headers USING (table_name, file_id))"""


def text_field(name_expr: str) -> str:
    """Return SQL that reads the field named by ``name_expr``, with missing-value tokens as null."""
    field = f"fields[list_position(names, {name_expr})]"
    return f"IF({field} IN {sql.MISSING_TOKENS}, NULL, {field})"


def _is_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_finite = f"isfinite(TRY_CAST({expr} AS DOUBLE)) IS TRUE"
    return f"(regexp_full_match({expr}, '{pattern}') AND {is_finite})"


def _double_field(column: str) -> str:
    text = text_field(f"'{column}'")
    return f"IF({_is_number(text)}, TRY_CAST({text} AS DOUBLE), NULL)"


def bigint_field(column: str) -> str:
    """Return SQL that parses ``column`` as BIGINT, or null if it is not a whole number."""
    text = text_field(f"'{column}'")
    return f"IF({_double_field(column)} % 1 = 0, TRY_CAST({text} AS BIGINT), NULL)"


_INTEGER_COLUMNS = ("sk_id_curr", "target", "days_employed")
_TEXT_FIELDS = {name: text_field(f"'{name}'") for name in APPLICATION_TYPES}
_NUMERIC_FIELDS = {c: bigint_field(c) for c in _INTEGER_COLUMNS} | {
    c: _double_field(c) for c in sql.AMOUNT_COLUMNS
}
_INVALID_NUMBER_FLAGS = [
    f"({_TEXT_FIELDS[c]} IS NOT NULL AND {c} IS NULL)::BIGINT" for c in _NUMERIC_FIELDS
]

_APPLICATIONS_CTE = f"""{PARSED_RECORDS_CTE},
    applications AS (
        SELECT table_name, list_contains(names, 'sk_id_curr') AS has_key, record_id, file_id,
               {', '.join(f'{expr} AS {c}' for c, expr in (_TEXT_FIELDS | _NUMERIC_FIELDS).items())},
               {' + '.join(_INVALID_NUMBER_FLAGS)} AS n_bad_numbers
        FROM records WHERE outcome = 'readable')"""

CSV_SCAN = f"""{_APPLICATIONS_CTE}
    SELECT * EXCLUDE (table_name, has_key) FROM applications
    WHERE table_name = 'application_train'"""

CSV_DELIVERY_REFRESH = f"""{_APPLICATIONS_CTE},
    train AS (FROM applications WHERE has_key AND table_name = 'application_train'),
    firsts AS (
        FROM applications WHERE has_key AND table_name IN ('application_train', 'application_test')
        QUALIFY row_number() OVER (
            PARTITION BY table_name, sk_id_curr ORDER BY file_id, record_id) = 1)
    SELECT table_name, file_id, record_id, sk_id_curr,
           IF(table_name = 'application_train', target, NULL) AS target,
           name_contract_type, code_gender,
           days_employed, {', '.join(sql.AMOUNT_COLUMNS)}, flag_unemployed
    FROM {sql.clean_values('firsts', 'train')}"""

CSV_INTAKE = f"""{PARSED_RECORDS_CTE}
    SELECT table_name, file_id, len(names) AS n_columns, count(*) - 1 AS n_records,
           count(*) FILTER (outcome = 'blank') AS n_blank,
           count(*) FILTER (outcome = 'bad_quoting') AS n_bad_quoting,
           count(*) FILTER (outcome = 'too_long') AS n_too_long,
           count(*) FILTER (outcome = 'readable') AS n_landed,
           count(*) FILTER (outcome = 'readable' AND len(fields) < len(names)) AS n_short,
           min(record_id) FILTER (outcome IN ('bad_quoting', 'too_long')) AS first_rejected_id
    FROM records GROUP BY 1, 2, 3"""

_KEY_COLUMNS = tuple(
    f"{table}.{key}" for table, keys in sql.PRIMARY_KEYS.items() for key in keys
)

CSV_HEADER_DRIFT = f"""{PARSED_RECORDS_CTE},
    expected AS (
        SELECT h.table_name, h.file_id, column_name, place
        FROM headers h JOIN file_columns c USING (table_name)
        WHERE c.file_id = (SELECT min(file_id) FROM headers o WHERE o.table_name = h.table_name))
    SELECT table_name, file_id, column_name,
           CASE WHEN f.place IS NULL THEN 'missing' WHEN e.place IS NULL THEN 'added'
                ELSE 'moved' END AS drift,
           e.place AS baseline_position, f.place AS file_position,
           drift = 'missing' AND table_name || '.' || column_name IN {_KEY_COLUMNS} AS blocks_load
    FROM expected e FULL JOIN file_columns f USING (table_name, file_id, column_name)
    WHERE e.place IS DISTINCT FROM f.place"""

_INFERRED_TYPE = f"""
    CASE WHEN (table_name, column_name) IN (SELECT table_name, column_name FROM category_rules)
             THEN 'string'
         WHEN count(field) = 0 THEN 'double'
         WHEN count(field) = count(TRY_CAST(field AS BIGINT))
                  FILTER (regexp_full_match(field, ' *[+-]?[0-9]+ *')) THEN 'bigint'
         WHEN count(field) = count(*) FILTER ({_is_number('field')}) THEN 'double'
         WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END"""

CSV_TYPE_INFERENCE = f"""{PARSED_RECORDS_CTE},
    seen AS (
        SELECT table_name, file_id, column_name,
               IF(outcome = 'readable', {text_field('column_name')}, NULL) AS field
        FROM file_columns JOIN records USING (table_name, file_id))
    FROM (SELECT table_name, file_id, column_name, count(field) AS n_values, {_INFERRED_TYPE} AS file_type
          FROM seen GROUP BY 1, 2, 3)
    JOIN (SELECT table_name, column_name, {_INFERRED_TYPE} AS table_type FROM seen GROUP BY 1, 2)
         USING (table_name, column_name)"""
