"""DuckDB SQL equivalents of the transform and load stage reports."""

from loanloom.plans import common_sql as sql

TRANSFORM_ALL = f"""
    SELECT table_name, column_name, n_rows, n_null, total, max_value
    FROM {sql.column_totals(sql.clean_tables())}"""

_COLUMN_LAYOUT = sql.union(
    f"""SELECT '{name}' AS table_name, column_name, {load_order}::BIGINT AS load_order,
               row_number() OVER () AS column_position
        FROM (DESCRIBE SELECT * EXCLUDE row_id FROM {name})"""
    for load_order, name in enumerate(sql.SOURCE_TABLES, start=1)
)

WAREHOUSE_RELOAD = f"""
    SELECT * EXCLUDE (max_value, n_distinct)
    FROM {_COLUMN_LAYOUT} JOIN {sql.column_totals({name: name for name in sql.SOURCE_TABLES})}
         USING (table_name, column_name)"""
