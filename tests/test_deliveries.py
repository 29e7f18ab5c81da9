"""Tests for the CSV delivery jobs, using synthetic malformed files."""

import pytest

from loanloom.plans import deliveries, deliveries_sql
from tests.helpers import assert_matches_sql, assert_rows, write_tables

FILES = {
    ("application_train", 2): [
        '\ufeff"AMT_CREDIT",SK_ID_CURR,sk_id_curr,Extra',
        "10,1,99,true",
        " 2.5e1 ,2.0",
        "ten,2.5,,FALSE",
        "  ",
        '1,"3',
        "1,4,5,6,7",
    ],
    ("application_train", 1): [
        "sk_id_curr,code_gender,officer_note",
        '1,NA," a,""b""\n\\"',
    ],
    ("application_train", 3): ["target", "1"],
    ("application_train", 4): ['broken"header', "1", ""],
    ("application_test", 1): ["sk_id_curr,target,amt_credit", "1,1,1e9"],
    ("bureau_balance", 1): ["sk_id_bureau,months_balance,status", "1,-1,0"],
    ("bureau_balance", 5): ["status"],
    ("", 6): [""],
}


@pytest.fixture
def delivered(tiny_dir, tmp_path):
    lines = [
        (table, file_id, text)
        for (table, file_id), texts in FILES.items()
        for text in texts
    ]
    records = [
        {"record_id": i, "file_id": file_id, "table_name": table, "record_text": text}
        for i, (table, file_id, text) in enumerate(lines)
    ]
    rules = [{"rule_id": 1, "table_name": "bureau_balance", "column_name": "status"}]
    records.reverse()
    return write_tables(
        tmp_path / "data", tiny_dir, csv_records=records, category_rules=rules
    )


def test_scan_matches_fields_to_columns_by_name(spark, delivered):
    result = deliveries.csv_scan(spark, delivered)
    assert_rows(
        result.select(
            "record_id", "sk_id_curr", "amt_credit", "officer_note", "n_bad_numbers"
        ),
        [
            (1, 1, 10.0, None, 0),
            (2, 2, 25.0, None, 0),
            (3, None, None, None, 2),
            (8, 1, None, ' a,"b"\n\\', 0),
            (10, None, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "job, query",
    [
        (deliveries.csv_intake, deliveries_sql.CSV_INTAKE),
        (deliveries.csv_header_drift, deliveries_sql.CSV_HEADER_DRIFT),
        (deliveries.csv_type_inference, deliveries_sql.CSV_TYPE_INFERENCE),
        (deliveries.csv_delivery_refresh, deliveries_sql.CSV_DELIVERY_REFRESH),
    ],
    ids=["intake", "drift", "types", "refresh"],
)
def test_job_matches_sql_on_malformed_headers_and_records(spark, delivered, job, query):
    assert_matches_sql(job(spark, delivered), delivered, query)


def test_intake_is_idempotent_and_stores_every_record(spark, delivered, tmp_path):
    for _ in range(2):
        deliveries.csv_intake(spark, delivered, str(tmp_path / "work"))
    stored = spark.read.parquet(
        str(tmp_path / "work" / "intake" / deliveries.INTAKE_RECORDS)
    )
    assert stored.count() == sum(map(len, FILES.values()))
    assert stored.where("record_id = 2").first().fields == [
        " 2.5e1 ",
        "2.0",
        None,
        None,
    ]
    assert_rows(
        stored.where("zone = 'quarantine'").select("record_text", "outcome"),
        [('1,"3', "bad_quoting"), ("1,4,5,6,7", "too_long"), ("1", "too_long")],
    )
