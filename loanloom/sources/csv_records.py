"""Parsing of CSV files stored as a table of raw records, each file with its own header.

The table has record_id, file_id, table_name and record_text. A file is identified by table_name
and file_id, and its lowest record_id is the header. Records are parsed independently, so large
files are distributed across tasks and a malformed record does not affect the others.
"""

from pyspark.sql import DataFrame

from loanloom.functions import csv_text
from loanloom.functions.sql import literal, quoted
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.sources.csv_files import ColumnTypes

FILE_KEY_COLUMNS = ["table_name", "file_id"]
RECORD_SCHEMA = (
    "record_id BIGINT, file_id BIGINT, table_name STRING, record_text STRING"
)

IS_READABLE = "outcome = 'readable'"
IS_MALFORMED = "outcome IN ('bad_quoting', 'too_long')"


def extract_file_headers(records: DataFrame) -> LookupTable:
    """Return a per-file lookup of header_id and the column ``names`` in header order."""
    headers = aggregate(
        records,
        FILE_KEY_COLUMNS,
        header_id="min(record_id)",
        header="min_by(record_text, record_id)",
        _rows="count(*)",
    )
    return LookupTable(
        with_columns(headers, names=csv_text.column_names("header")).drop("header"),
        FILE_KEY_COLUMNS,
    )


def parse_records(records: DataFrame, headers: LookupTable) -> DataFrame:
    """Add the file's column ``names``, the record's ``fields`` and its parse ``outcome``.

    The outcome is the first match among header, blank, bad_quoting, too_long and readable.
    """
    # Wrap the split in a generator so it runs once instead of again in every filter on outcome.
    split_df = headers.attach(records, spread_by="record_id").selectExpr(
        "*", f"explode(array({csv_text.split_fields('record_text')})) AS fields"
    )
    outcome_expr = f"""
        CASE WHEN record_id = header_id THEN 'header'
             WHEN {csv_text.is_blank("record_text")} THEN 'blank'
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN size(fields) > size(names) THEN 'too_long'
             ELSE 'readable'
        END"""
    return with_columns(split_df, outcome=outcome_expr)


def apply_schema(parsed_df: DataFrame, column_types: ColumnTypes) -> DataFrame:
    """Cast readable records to the declared schema, matching columns by header name.

    Missing columns and fields become null. Values that fail to cast also become null and are
    counted in n_bad_numbers.
    """
    raw_df = parsed_df.where(IS_READABLE).selectExpr(
        "record_id",
        "file_id",
        *(
            f"get(fields, int(array_position(names, {literal(name)})) - 1) AS {quoted('_' + name)}"
            for name in column_types
        ),
    )
    cast_exprs = {
        name: csv_text.as_type(quoted("_" + name), dtype)
        for name, dtype in column_types.items()
    }
    cast_failure_exprs = (
        f"bigint({quoted(name)} IS NULL AND {csv_text.as_string(quoted('_' + name))} IS NOT NULL)"
        for name, dtype in column_types.items()
        if dtype != "string"
    )
    return with_columns(raw_df, **cast_exprs).selectExpr(
        "record_id",
        "file_id",
        *map(quoted, column_types),
        f"{' + '.join(['0L', *cast_failure_exprs])} AS n_bad_numbers",
    )


def get_rejected_records(
    parsed_df: DataFrame, condition: str = IS_MALFORMED
) -> DataFrame:
    """Return the records to quarantine, with their raw text and rejection ``reason``."""
    rejected_df = parsed_df.where(condition)
    return rejected_df.selectExpr(
        *FILE_KEY_COLUMNS, "record_id", "record_text", "outcome AS reason"
    )
