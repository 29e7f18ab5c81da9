"""Check, clean, load and analyse loan applications and credit histories."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.jobs import discover_jobs
from loanloom.operators.batching import BATCH_SIZE
from loanloom.plans import refresh
from loanloom.plans.loads import audit_and_load, set_up_database
from loanloom.plans.releases import publish_refresh
from loanloom.session import build_session
from loanloom.sources.jdbc import JdbcWarehouse, PacedJdbcWarehouse
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.stored_table import StoredTable
from loanloom.sources.warehouse import CatalogWarehouse, Warehouse
from loanloom.streaming.feeds import Pace

_FOLDERS = {
    "source": "folder with the four CSV tables",
    "staging": "folder for the raw and the transformed zone",
    "releases": "folder for the runs and what they publish",
    "data": "folder of Parquet tables, such as a zone",
    "target": "folder for the CSV tables",
    "table": "folder of a table that an incremental load or a stream keeps",
}
_MAX_REPORT_ROWS = 1000


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.database:
        return CatalogWarehouse(spark, args.database, args.location)
    properties = args.jdbc_properties
    if args.pause is None:
        return JdbcWarehouse(spark, args.jdbc_url, properties, args.batch_size)
    folder = resolve_work_folder(spark, getattr(args, "staging", None), "paced-load")
    return PacedJdbcWarehouse(
        spark, args.jdbc_url, folder, properties, args.batch_size, args.pause
    )


def _json_file(path: str):
    return json.loads(Path(path).read_text())


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_REPORT_ROWS, truncate=False)


def _extract(args: argparse.Namespace) -> None:
    """Land the CSV tables in the raw zone."""
    refresh.extract(build_session(), args.source, args.staging, args.types)


def _transform(args: argparse.Namespace) -> None:
    """Clean the raw zone into the transformed zone."""
    refresh.transform(build_session(), args.staging)


def _load(args: argparse.Namespace) -> None:
    """Replace the warehouse tables with the transformed zone."""
    spark = build_session()
    refresh.load(spark, args.staging, _create_warehouse(spark, args))


def _refresh(args: argparse.Namespace) -> None:
    """Extract, transform and load as one job."""
    spark = build_session()
    rules = recipe.CATEGORY_RULES if args.check else None
    folders = (args.source, args.staging)
    warehouse = _create_warehouse(spark, args)
    _show_report(
        refresh.full_refresh(spark, *folders, warehouse, args.types, rules, args.resume)
    )


def _setup(args: argparse.Namespace) -> None:
    """Create a relational database from the CSV tables, with enforced primary keys."""
    if not args.jdbc_url:
        raise SystemExit("setup needs a --jdbc-url")
    spark = build_session()
    _show_report(
        set_up_database(
            spark, args.source, _create_warehouse(spark, args), args.types, args.staging
        )
    )


def _audit(args: argparse.Namespace) -> None:
    """Check, clean and load the CSV tables without staging, and verify the keys."""
    spark = build_session()
    _show_report(
        audit_and_load(
            spark, args.source, _create_warehouse(spark, args), types=args.types
        )
    )


def _publish(args: argparse.Namespace) -> None:
    """Refresh into a new release, safely next to other runs and readers."""
    spark = build_session()
    print(
        publish_refresh(
            spark, args.source, args.releases, args.scheduled_at, args.types
        ).zone
    )


def _export(args: argparse.Namespace) -> None:
    """Write the four tables of a zone as CSV."""
    refresh.export_csv(build_session(), args.data, args.target)


def _expired(args: argparse.Namespace) -> None:
    """List the folders of a stored table that only its old versions need."""
    table = StoredTable(build_session(), args.table)
    # Version 0 holds the export that a load started from, which its report compares with.
    for folder in table.expired_folders(args.keep, also_keep=[0]):
        print(folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs that 'run' knows."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    job = discover_jobs()[args.job]
    spark = build_session()
    options = {}
    if args.work_dir:
        options["work_dir"] = args.work_dir
    if args.every or args.max_files:
        options["pace"] = Pace(args.every, args.max_files)
    if args.database or args.jdbc_url:
        options["warehouse"] = _create_warehouse(spark, args)
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_warehouse_options(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    target = parser.add_mutually_exclusive_group(required=required)
    target.add_argument("--database", help="database in Spark's catalog")
    target.add_argument("--jdbc-url", help="URL of a relational database")
    parser.add_argument("--location", help="folder for the tables of --database")
    parser.add_argument(
        "--jdbc-properties", type=_json_file, help="JSON file with the login"
    )
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per insert"
    )
    parser.add_argument(
        "--pause", type=float, help="load batch by batch, this many seconds apart"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        if "source" in folders:
            added.add_argument(
                "--types", type=_json_file, help="JSON file: table, column, type"
            )
        return added

    command(_extract, "source", "staging")
    command(_transform, "staging")
    _add_warehouse_options(command(_load, "staging"))
    whole = command(_refresh, "source", "staging")
    whole.add_argument(
        "--check", action="store_true", help="also run the quality checks"
    )
    whole.add_argument(
        "--resume", action="store_true", help="go on with a run that stopped"
    )
    _add_warehouse_options(whole)
    _add_warehouse_options(command(_audit, "source"))
    _add_warehouse_options(command(_setup, "source", "staging"))
    command(_publish, "source", "releases").add_argument(
        "--scheduled-at",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time of this run",
    )
    command(_export, "data", "target")
    command(_expired, "table").add_argument(
        "--keep", type=int, default=10, help="versions to keep"
    )
    command(_jobs)
    run = command(_run, "data")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--output", help="new Parquet folder for the result; else its start is shown"
    )
    run.add_argument(
        "--work-dir", help="folder for the job's tables; reuse it to resume"
    )
    run.add_argument(
        "--every", help="keep a stream running, for instance every '10 minutes'"
    )
    run.add_argument("--max-files", type=int, help="files per increment of a stream")
    _add_warehouse_options(run, required=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command line; cluster settings come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    args.action(args)
