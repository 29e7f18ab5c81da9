"""DuckDB SQL equivalents of the key validation reports."""

from loanloom.plans import common_sql as sql

DUPLICATE_COUNT = "FROM " + sql.union(
    f"""SELECT '{name}' AS table_name, n_rows, n_keys, n_rows - n_keys AS n_dropped,
               n_rows - n_versions AS n_exact_repeats
        FROM (SELECT count(*) AS n_rows, count(DISTINCT row({', '.join(keys)})) AS n_keys,
                     count(DISTINCT row(*COLUMNS(* EXCLUDE row_id))) AS n_versions
              FROM {sql.nan_to_null(name)})"""
    for name, keys in sql.PRIMARY_KEYS.items()
)

DUPLICATE_CONFLICTS = "FROM " + sql.union(
    f"""WITH keyed AS (SELECT {sql.PRIMARY_KEYS[name][0]} AS key_value, * FROM {sql.nan_to_null(name)}),
        differing AS (
            SELECT key_value, column_name FROM {sql.cells(name)} JOIN keyed USING (row_id)
            GROUP BY ALL HAVING count(DISTINCT row(text, number)) > 1),
        versions AS (
            SELECT key_value, count(*) AS n_rows,
                   count(DISTINCT row(*COLUMNS(* EXCLUDE row_id))) AS n_versions,
                   min(row_id) AS kept_row_id
            FROM keyed GROUP BY key_value)
        SELECT '{name}' AS table_name, versions.*,
               string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
        FROM versions JOIN differing USING (key_value) GROUP BY ALL"""
    for name in sql.SOURCE_TABLES[:3]
)


def primary_key_report(tables: dict[str, str]) -> str:
    """Build the primary key validation query for a mapping of table names to SQL relations."""
    return "FROM " + sql.union(
        f"""SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
                   coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
                   count(*) FILTER (n > 1 AND NOT has_null) AS duplicate_keys,
                   coalesce(sum(n) FILTER (n > 1 AND NOT has_null), 0)::BIGINT AS duplicate_rows,
                   coalesce(max(n) FILTER (NOT has_null), 0) AS max_key_rows,
                   null_key_rows = 0 AND duplicate_keys = 0 AS is_valid
            FROM (SELECT count(*) AS n, {' + '.join(sql.PRIMARY_KEYS[name])} IS NULL AS has_null
                  FROM {relation} GROUP BY {', '.join(sql.PRIMARY_KEYS[name])})"""
        for name, relation in tables.items()
    )


PRIMARY_KEY_CHECK = primary_key_report({name: name for name in sql.SOURCE_TABLES})

FOREIGN_KEY_CHECK = "FROM " + sql.union(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
               count(*) - count({key}) AS null_key_rows,
               count({key}) FILTER (NOT found) AS orphan_rows,
               count(DISTINCT {key}) FILTER (NOT found) AS orphan_keys
        FROM (SELECT {key}, EXISTS (FROM {parent} p WHERE p.{key} = c.{key}) AS found
              FROM {child} c)"""
    for child, parent, key in (
        ("bureau", "application_train", "sk_id_curr"),
        ("bureau_balance", "bureau", "sk_id_bureau"),
    )
)

TRAIN_TEST_OVERLAP = """
    SELECT sk_id_curr, count(DISTINCT a.row_id) AS train_rows,
           count(DISTINCT b.row_id) AS test_rows, min(a.row_id) AS train_row_id,
           min(b.row_id) AS test_row_id, first(target ORDER BY a.row_id) AS target
    FROM application_train a JOIN application_test b USING (sk_id_curr) GROUP BY sk_id_curr"""

LINKED_APPLICANT_GROUPS = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau WHERE sk_id_curr IS NOT NULL),
    links AS (
        SELECT DISTINCT a.sk_id_curr AS member, b.sk_id_curr AS neighbour
        FROM holdings a JOIN holdings b USING (sk_id_bureau)),
    reach AS (
        SELECT sk_id_curr, sk_id_curr AS member FROM holdings
        UNION SELECT sk_id_curr, neighbour FROM reach JOIN links USING (member))
    SELECT sk_id_curr, min(member) AS group_id, count(*) AS group_size,
           coalesce(bool_or(member IN (SELECT sk_id_curr FROM application_train))
                    AND bool_or(member IN (SELECT sk_id_curr FROM application_test)), false)
               AS spans_train_test
    FROM reach GROUP BY sk_id_curr"""
