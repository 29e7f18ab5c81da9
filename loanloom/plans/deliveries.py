"""Ingestion jobs for CSV deliveries that may contain header drift and malformed records."""

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions import csv_text
from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import any_of, is_in, literal
from loanloom.operators.dedup import keep_first
from loanloom.operators.frames import aggregate, union_reports, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.plans.cleaning import clean_tables
from loanloom.recipe import APPLICANT, LABEL, TEST, TRAIN
from loanloom.session import run_concurrently
from loanloom.sources.csv_records import (
    FILE_KEY_COLUMNS,
    IS_MALFORMED,
    IS_READABLE,
    RECORD_SCHEMA,
    extract_file_headers,
    parse_records,
    get_rejected_records,
    apply_schema,
)
from loanloom.sources.files import join_path
from loanloom.sources.scratch import materialize, resolve_work_folder
from loanloom.sources.tables import read_category_rules, table_path, write_table
from loanloom.sources.warehouse import Warehouse, new_warehouse, replace_tables

REJECTED_RECORDS = "rejected_records"
INTAKE_RECORDS = "records"
INTAKE_HEADERS = "headers"

# Columns to read from delivered application files, with their data types.
APPLICATION_TYPES = {
    APPLICANT: "bigint",
    LABEL: "bigint",
    "name_contract_type": "string",
    "code_gender": "string",
    "name_type_suite": "string",
    "days_employed": "bigint",
    "officer_note": "string",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
}
_EXCLUDED_COLUMNS = ("name_type_suite", "officer_note", "n_bad_numbers")


def _read_records(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    records = spark.read.schema(RECORD_SCHEMA).parquet(
        table_path(data_dir, recipe.CSV_RECORDS)
    )
    return records.where(is_in("table_name", tables)) if tables else records


def _column_in_mapping_expr(columns_by_table) -> str:
    """Build a SQL predicate matching the (table_name, column_name) pairs in the mapping."""
    return any_of(
        f"table_name = {literal(table)} AND {is_in('column_name', columns)}"
        for table, columns in columns_by_table.items()
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all training deliveries into one typed table, tolerating bad records and fields."""
    records = _read_records(spark, data_dir, TRAIN)
    return apply_schema(
        parse_records(records, extract_file_headers(records)), APPLICATION_TYPES
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's data type from all its values, per file and per table.

    Columns with a category rule are always strings, so digit-only status codes stay categorical.
    """
    records = _read_records(spark, data_dir)
    headers, category_rules = run_concurrently(
        spark,
        lambda: extract_file_headers(records),
        lambda: read_category_rules(spark, data_dir),
    )
    fields = (
        parse_records(records, headers)
        .where(IS_READABLE)
        .selectExpr(*FILE_KEY_COLUMNS, "posexplode(fields) AS (position, field)")
    )
    field_stats = aggregate(
        with_columns(fields, fits=csv_text.fitting_types("field")),
        [*FILE_KEY_COLUMNS, "position"],
        n_values="count(fits)",
        fits="bit_and(fits)",
    )
    columns = headers.table.selectExpr(
        *FILE_KEY_COLUMNS, "names", "posexplode(names) AS (position, column_name)"
    ).where("array_position(names, column_name) = position + 1")
    file_types = materialize(
        columns.drop("names").join(field_stats, [*FILE_KEY_COLUMNS, "position"], "left")
    )
    join_keys = ["table_name", "column_name"]
    table_types = LookupTable(
        aggregate(file_types, join_keys, table_fits="bit_and(fits)"), join_keys
    )
    is_category = _column_in_mapping_expr(category_rules)
    return table_types.attach(file_types, spread_by="file_id").selectExpr(
        *FILE_KEY_COLUMNS,
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        f"IF({is_category}, 'string', {csv_text.narrowest_type('fits')}) AS file_type",
        f"IF({is_category}, 'string', {csv_text.narrowest_type('table_fits')}) AS table_type",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added and moved columns relative to each table's first delivery."""
    headers = extract_file_headers(_read_records(spark, data_dir)).table
    first_headers = keep_first(headers, ["table_name"], order_by="file_id")
    baselines = LookupTable(
        first_headers.selectExpr("table_name", "names AS baseline"), ["table_name"]
    )
    positions = (
        baselines.attach(headers, spread_by="file_id")
        .where("names <> baseline")
        .selectExpr("*", "explode(array_union(baseline, names)) AS column_name")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "column_name",
            "nullif(array_position(baseline, column_name), 0) AS baseline_position",
            "nullif(array_position(names, column_name), 0) AS file_position",
        )
    )
    drift_expr = """CASE WHEN file_position IS NULL THEN 'missing'
                    WHEN baseline_position IS NULL THEN 'added' ELSE 'moved' END"""
    return positions.where("NOT baseline_position <=> file_position").selectExpr(
        *FILE_KEY_COLUMNS,
        "column_name",
        f"{drift_expr} AS drift",
        "baseline_position",
        "file_position",
        f"file_position IS NULL AND {_column_in_mapping_expr(recipe.PRIMARY_KEYS)} AS blocks_load",
    )


def csv_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the deliveries, quarantine malformed records and return record counts per file.

    A single write routes each record to exactly one of ``zone=raw`` (fields null-padded to the
    header length), ``zone=quarantine`` (original text and parse outcome) or ``zone=skipped``, each
    partitioned by table. File headers are stored alongside. Rerunning overwrites all output.
    """
    folder = resolve_work_folder(spark, work_dir, "intake")
    records = _read_records(spark, data_dir)
    headers = extract_file_headers(records)
    padding = "array_repeat(CAST(NULL AS STRING), size(names) - size(fields))"
    routed = parse_records(records, headers).selectExpr(
        *FILE_KEY_COLUMNS,
        "record_id",
        "outcome",
        "bigint(size(names)) AS n_columns",
        f"{IS_READABLE} AND size(fields) < size(names) AS is_short",
        f"IF({IS_READABLE}, concat(fields, {padding}), NULL) AS fields",
        f"IF({IS_MALFORMED}, record_text, NULL) AS record_text",
        f"CASE WHEN {IS_READABLE} THEN 'raw' WHEN {IS_MALFORMED} THEN 'quarantine'"
        " ELSE 'skipped' END AS zone",
        "table_name AS for_table",
    )
    path = join_path(folder, INTAKE_RECORDS)
    run_concurrently(
        spark,
        lambda: routed.write.mode("overwrite")
        .partitionBy("zone", "for_table")
        .parquet(path),
        lambda: write_table(headers.table, folder, INTAKE_HEADERS),
    )
    return aggregate(
        spark.read.schema(routed.schema).parquet(path),
        [*FILE_KEY_COLUMNS, "n_columns"],
        n_records="count_if(outcome <> 'header')",
        n_blank="count_if(outcome = 'blank')",
        n_bad_quoting="count_if(outcome = 'bad_quoting')",
        n_too_long="count_if(outcome = 'too_long')",
        n_landed=f"count_if({IS_READABLE})",
        n_short="count_if(is_short)",
        first_rejected_id=f"min(record_id) FILTER (WHERE {IS_MALFORMED})",
    )


def csv_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fully refresh both application tables, keeping each applicant's first row across deliveries.

    Malformed records and entire files without an applicant ID column are quarantined in
    ``work_dir``. Each loaded row retains its source file and record IDs for lineage.
    """
    folder = resolve_work_folder(spark, work_dir, "deliveries")
    records = _read_records(spark, data_dir, *recipe.APPLICATION_TABLES)
    parsed = with_columns(
        parse_records(records, extract_file_headers(records)),
        outcome=f"IF(array_contains(names, '{APPLICANT}'), outcome, 'file_without_key')",
    )

    def stage_applications(table: str, *columns_to_drop: str) -> DataFrame:
        typed_df = apply_schema(
            parsed.where(f"table_name = '{table}'"), APPLICATION_TYPES
        )
        staged_df = materialize(typed_df.drop(*_EXCLUDED_COLUMNS, *columns_to_drop))
        return with_columns(staged_df, **{ROW_ID: "struct(file_id, record_id)"})

    rejected = get_rejected_records(
        parsed, f"{IS_MALFORMED} OR outcome = 'file_without_key'"
    )
    train, test, _ = run_concurrently(
        spark,
        lambda: stage_applications(TRAIN),
        lambda: stage_applications(TEST, LABEL),
        lambda: write_table(rejected, folder, REJECTED_RECORDS),
    )
    cleaned = clean_tables({TRAIN: train, TEST: test})
    loaded = replace_tables(
        warehouse or new_warehouse(spark), cleaned, without=(ROW_ID,)
    )
    return union_reports(
        loaded, lambda _, df: df.selectExpr("file_id", "* EXCEPT (file_id)")
    )
