"""DuckDB SQL fragments shared by the ``*_sql`` modules. Subqueries are parenthesised.

The constants in ``recipe`` are intentionally duplicated here so a mistake there fails the tests.
"""

SOURCE_TABLES = ("application_train", "application_test", "bureau", "bureau_balance")
PRIMARY_KEYS = {
    "application_train": ("sk_id_curr",),
    "application_test": ("sk_id_curr",),
    "bureau": ("sk_id_bureau",),
    "bureau_balance": ("sk_id_bureau", "months_balance"),
}
AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity")
CLEAN_STATUS = "IF(status IN ('C', 'X', '0', '1', '2', '3', '4', '5'), status, 'X')"
MISSING_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def union(queries) -> str:
    """Union the queries by column name, keeping duplicates."""
    return "(" + " UNION ALL BY NAME ".join(f"({query})" for query in queries) + ")"


def nan_to_null(table: str) -> str:
    """Replace NaN values with null."""
    return f"""(SELECT IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
                          NULL, COLUMNS(*)) FROM {table})"""


def csv_round_trip(table: str) -> str:
    """Simulate a CSV round trip by replacing missing-value tokens with null."""
    return f"(SELECT IF(COLUMNS(*)::VARCHAR IN {MISSING_TOKENS}, NULL, COLUMNS(*)) FROM {table})"


def deduplicate(table: str, keys: str) -> str:
    """Keep the row with the lowest row_id for each key."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_id) = 1)"


def cells(table: str) -> str:
    """Unpivot to one row per cell: row_id, column_name, data_type, text, number and is_null."""
    return f"""(
        SELECT row_id, column_name, lower(cell.kind) AS data_type,
               IF(cell.kind = 'VARCHAR', cell.content, NULL) AS text,
               IF(cell.kind = 'VARCHAR', NULL, TRY_CAST(cell.content AS DOUBLE)) AS number,
               cell.content IS NULL AS is_null
        FROM (UNPIVOT (SELECT row_id, struct_pack(kind := typeof(COLUMNS(* EXCLUDE row_id)),
                                                  content := COLUMNS(* EXCLUDE row_id)::VARCHAR)
                       FROM {nan_to_null(table)})
              ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE cell))"""


def unpivot_tables(tables: dict[str, str]) -> str:
    """Unpivot each table with :func:`cells` and union the results with a table_name column."""
    return union(
        f"SELECT '{name}' AS table_name, * FROM {cells(t)}"
        for name, t in tables.items()
    )


def quantile(value: str, probability: float) -> str:
    """Build a linearly interpolated quantile aggregate, exact when adjacent values are equal."""
    sorted_values = f"list({value} ORDER BY {value}) FILTER (WHERE {value} IS NOT NULL)"
    rank = f"({probability}::DOUBLE * (count({value}) - 1))"
    lower, upper = (
        f"({sorted_values})[{func}({rank})::BIGINT + 1]" for func in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


def cap(column: str, train: str = "application_train") -> str:
    """Compute the 99th percentile of a column in the training table."""
    return f"(SELECT {quantile(column, 0.99)} FROM {train} WHERE NOT isnan({column}))"


def cap_amounts(table: str, train: str = "application_train") -> str:
    """Apply the training caps to the amount columns."""
    amounts = (
        f"IF({c} > {cap(c, train)}, {cap(c, train)}, {c}) AS {c}"
        for c in AMOUNT_COLUMNS
    )
    return f"(SELECT * REPLACE ({', '.join(amounts)}) FROM {nan_to_null(table)})"


def fill_numeric_nulls(table: str) -> str:
    """Fill numeric nulls with 0, excluding the label."""
    return f"""(SELECT IF(typeof(COLUMNS(*)) IN ('BIGINT', 'DOUBLE')
                              AND alias(COLUMNS(*)) <> 'target',
                          coalesce(COLUMNS(*), try(cast_to_type('0', COLUMNS(*)))), COLUMNS(*))
                FROM {table})"""


def fill_all_nulls(table: str) -> str:
    """Fill missing values in all columns with zero."""
    return f"(SELECT coalesce(COLUMNS(*), '0') FROM {nan_to_null(table)})"


def clean_values(table: str, train: str = "application_train") -> str:
    """Apply all row-level cleaning rules to an application table."""
    return fill_numeric_nulls(f"""(
        SELECT * REPLACE (coalesce(code_gender, 'XNA') AS code_gender,
                          IF(days_employed = 365243, 0, days_employed) AS days_employed),
               IF(days_employed = 365243, 1, 0)::BIGINT AS flag_unemployed
        FROM {cap_amounts(table, train)})""")


def clean_tables(source=str) -> dict[str, str]:
    """Return cleaning queries for the four tables; ``source`` maps each name to its input SQL."""
    return {
        "application_train": clean_values(
            deduplicate(source("application_train"), "sk_id_curr")
        ),
        "application_test": clean_values(
            deduplicate(source("application_test"), "sk_id_curr")
        ),
        "bureau": fill_all_nulls(source("bureau")),
        "bureau_balance": f"(SELECT * REPLACE ({CLEAN_STATUS} AS status) FROM bureau_balance)",
    }


def column_totals(tables: dict[str, str]) -> str:
    """Compute control totals per table and column."""
    return f"""(
        SELECT table_name, column_name, replace(data_type, 'varchar', 'string') AS data_type,
               count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
               coalesce(sum(coalesce(number, length(text))), 0) AS total,
               max(coalesce(number, length(text))) AS max_value,
               IF(data_type = 'varchar', count(DISTINCT text), NULL) AS n_distinct
        FROM {unpivot_tables(tables)} c GROUP BY table_name, column_name, c.data_type)"""


def fences(unpivoted: str) -> str:
    """Compute quartiles and IQR outlier fences per table and column from unpivoted rows."""
    return f"""(
        SELECT table_name, column_name, count(*) AS n_values,
               {quantile('number', 0.25)} AS q1, {quantile('number', 0.75)} AS q3,
               q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {unpivoted} WHERE number IS NOT NULL GROUP BY table_name, column_name)"""


RAW_CELLS = unpivot_tables({name: name for name in SOURCE_TABLES})
CLEAN_TRAIN = clean_tables()["application_train"]
DEDUPED_CREDITS = deduplicate(
    f"{nan_to_null('bureau')} WHERE sk_id_bureau IS NOT NULL", "sk_id_bureau"
)
MONTHLY_STATUSES = f"""(
    SELECT sk_id_bureau, months_balance, {CLEAN_STATUS} AS status,
           TRY_CAST({CLEAN_STATUS} AS BIGINT) AS band
    FROM {deduplicate('bureau_balance', 'sk_id_bureau, months_balance')}
    WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL)"""
DEFAULT_RATE = """count(*) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults,
    n_defaults / n_applicants AS default_rate"""
