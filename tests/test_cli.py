import json

import pytest

from loanloom.cli import main
from loanloom.jobs import discover_jobs
from loanloom.sources.stored_table import StoredTable


def test_runs_etl_stages_then_dq_report_on_raw_zone(spark, source_dir, tmp_path):
    staging_args = ["--staging", str(tmp_path / "staging")]
    (tmp_path / "types.json").write_text(
        json.dumps({"bureau": {"SK_ID_CURR": "string"}})
    )
    main(
        [
            "extract",
            "--source",
            source_dir,
            *staging_args,
            "--types",
            str(tmp_path / "types.json"),
        ]
    )
    main(["transform", *staging_args])
    main(["load", *staging_args, "--database", "from_command_line"])
    assert spark.table("from_command_line.application_train").count() == 4
    assert ("SK_ID_CURR", "string") in spark.table("from_command_line.bureau").dtypes
    main(
        [
            "run",
            "dq_suite",
            "--data",
            f"{tmp_path}/staging/raw",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").where("is_warning").count() == 5


def test_publish_export_and_audit(spark, source_dir, tmp_path, capsys):
    schedule_args = ["--scheduled-at", "2025-09-01T12:00:00Z"]
    main(
        [
            "publish",
            "--source",
            source_dir,
            "--releases",
            f"{tmp_path}/releases",
            *schedule_args,
        ]
    )
    main(
        [
            "export",
            "--data",
            capsys.readouterr().out.strip(),
            "--target",
            f"{tmp_path}/csv",
        ]
    )
    warehouse_args = ["--database", "audited", "--location", f"{tmp_path}/warehouse"]
    main(["audit", "--source", f"{tmp_path}/csv", *warehouse_args])
    assert "duplicate_keys" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/warehouse/application_train").count() == 4
    primary_key = spark.sql(
        "SHOW TBLPROPERTIES audited.application_train (primary_key)"
    ).first()
    assert primary_key.value == "SK_ID_CURR"


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == discover_jobs().keys()
        >= {"dq_suite", "stream_csv_ingest", "default_scores"}
    )


def test_rejects_unsupported_job_option(spark, tiny_dir):
    with pytest.raises(SystemExit, match="takes no pace"):
        main(["run", "preview", "--data", tiny_dir, "--every", "10 minutes"])


def test_expired_directories_are_listed_but_not_deleted(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path))
    for version in range(3):
        table.replace([0], spark.range(version, version + 1), version)
    main(["expired", "--table", str(tmp_path), "--keep", "1"])
    assert spark.read.parquet(*capsys.readouterr().out.split()).collect() == [(1,)]
