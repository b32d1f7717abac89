"""Run the forecast jobs from a shell or a scheduler. The exit status is 1 if the data fails, and 0 otherwise."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from slotcast.catalog import discover_queries
from slotcast.errors import DataError
from slotcast.functions.times import as_utc, utc_now
from slotcast.ingest.backfill import backfill, list_findings, load_one_file
from slotcast.ingest.replay import replay
from slotcast.ingest.strict_load import load_date, parse_landing_date
from slotcast.operators.checks import ERROR
from slotcast.plans.daily import STEPS, STOPPED, SUCCESS, DailyJob
from slotcast.plans.manual import manual_id, run_manually
from slotcast.plans.refresh import build_unchecked, refresh
from slotcast.plans.warehouse import Run, Warehouse
from slotcast.quality.gates import is_stale, enforce_gates
from slotcast.reporting import store_report
from slotcast.schema import ANSWER_SCHEMA
from slotcast.session import build_session
from slotcast.sources import api, csv_files
from slotcast.sources.landing import list_files

# Holds the API URL template, with a {place} placeholder. It usually includes an API key, so it isn't a CLI argument.
API_URL_ENV_VAR = "SLOTCAST_API_URL"

# A command handler returns True on success.
Command = Callable[[SparkSession, argparse.Namespace], bool]


def _build_fetcher(spark: SparkSession, args: argparse.Namespace) -> api.Fetcher:
    if args.recorded:
        return api.recorded(spark.read.schema(ANSWER_SCHEMA).parquet(args.recorded))
    if API_URL_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {API_URL_ENV_VAR} to fetch from the API.")
    return api.live_fetcher(
        spark.read.parquet(args.locations),
        api.http_get(os.environ[API_URL_ENV_VAR]),
        args.connections,
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Do, or resume, one run of the scheduled job."""
    run = Run(args.run_id, args.now, args.landing_date or args.now.date())
    status = DailyJob(Warehouse(spark, args.root), _build_fetcher(spark, args)).run(
        run, args.stop_after, args.retry
    )
    print(status)
    return status in (SUCCESS, STOPPED)


def _run_manual(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch now, and leniently load the result together with what a working folder still holds."""
    run = Run(args.run_id or manual_id(args.now), args.now, args.now.date())
    result = run_manually(
        Warehouse(spark, args.root), run, _build_fetcher(spark, args), args.folder
    )
    print(result)
    return not result.failed


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Strictly load the unseen files of one landing date."""
    warehouse = Warehouse(spark, args.root)
    files = warehouse.landing.flat_files([args.date])
    result = load_date(
        files,
        warehouse.raw,
        str(args.date),
        args.now,
        force=args.force,
        keep_tokens_in=args.keep_na,
    )
    print(result)
    return not result.bad_files


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Store a report of everything that a load of one landing date would reject."""
    warehouse = Warehouse(spark, args.root)
    files = warehouse.landing.flat_files([args.date])
    column_types = warehouse.raw.types()
    parsed = (
        csv_files.parse_by_position(files)
        if args.positional
        else csv_files.parse_by_name(files, types=column_types)
    )
    problems = store_report(
        csv_files.list_problems(parsed),
        "load_problems",
        args.report_dir or warehouse.report_dir,
    )
    problems.show(truncate=False)
    return problems.isEmpty()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Leniently load every output file under a folder that raw lacks, and store a report of failures and drift."""
    warehouse = Warehouse(spark, args.root)
    report = backfill(
        list_files(spark, args.folder),
        warehouse.raw,
        args.now,
        args.run_id,
        warehouse.landing,
    )
    store_report(
        list_findings(report),
        "backfill_findings",
        args.report_dir or warehouse.report_dir,
    )
    report.groupBy("status", "reason").agg({"*": "count", "rows_loaded": "sum"}).show(
        truncate=False
    )
    return True


def _load_file(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Leniently load one output file."""
    warehouse = Warehouse(spark, args.root)
    print(
        load_one_file(
            spark,
            args.path,
            warehouse.raw,
            args.now,
            args.run_id,
            warehouse.landing,
            not args.force,
        )
    )
    return True


def _add_column(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Capture one more payload field, named by its keys joined with "_", in all later runs."""
    Warehouse(spark, args.root).raw.add_columns({args.name: args.type})
    return True


def _replay(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild one landing date's CSV from its landed payloads, ready to be loaded."""
    warehouse = Warehouse(spark, args.root)
    files = warehouse.landing.payload_files(args.date)
    report_dir = args.report_dir or warehouse.report_dir
    print(
        f"{replay(files, warehouse.landing, str(args.date), report_dir, warehouse.raw.flat_types()).count()} rows"
    )
    return True


def _run_quality_gates(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Apply the row-count, volume and freshness gates to one run."""
    print(
        enforce_gates(Warehouse(spark, args.root).raw.counts(), args.run_id, args.now)
    )
    return True


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Gate one run, then rebuild, check and publish every model from all of raw."""
    warehouse = Warehouse(spark, args.root)
    statuses = refresh(warehouse.raw.rows(), warehouse.marts, args.run_id, args.now)
    print(statuses)
    return ERROR not in statuses.values()


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish every model without gates or checks."""
    warehouse = Warehouse(spark, args.root)
    build_unchecked(warehouse.raw.rows(), warehouse.marts, args.now, args.full_refresh)
    return True


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fail if raw has gone more than 26 hours without a load. Schedule this apart from the daily job."""
    stale = is_stale(Warehouse(spark, args.root).raw.rows(), args.now)
    print("stale" if stale else "fresh")
    return not stale


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL on the warehouse, whose tables are named <layer>__<model>, as in analytics__daily_summary."""
    Warehouse(spark, args.root).expose(args.now)
    spark.sql(args.statement).show(truncate=False)
    return True


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a ready-made query over a dataset folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if uses_warehouse:
            subparser.add_argument(
                "root",
                help="the warehouse's folder, on any file system that Spark reads",
            )
            subparser.add_argument(
                "--now", type=as_utc, default=utc_now(), help="the UTC time to run as"
            )
        return subparser

    daily_cmd = add_command("daily", _run_daily)
    manual_cmd = add_command("manual", _run_manual)
    for subparser in (daily_cmd, manual_cmd):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--locations",
            help=f"a Parquet table of places to request from ${API_URL_ENV_VAR}",
        )
        source_group.add_argument(
            "--recorded", help="a Parquet table of recorded answers"
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="how many requests may run at once",
        )
    daily_cmd.add_argument("--landing-date", type=parse_landing_date)
    daily_cmd.add_argument("--stop-after", choices=STEPS)
    daily_cmd.add_argument(
        "--retry",
        action="store_true",
        help="after a failed extract, ask again for what failed",
    )
    manual_cmd.add_argument("folder")

    load_cmd = add_command("load", _load)
    dry_run_cmd = add_command("dry-run", _dry_run)
    replay_cmd = add_command("replay", _replay)
    for subparser in (load_cmd, dry_run_cmd, replay_cmd):
        subparser.add_argument("date", type=parse_landing_date)
    load_cmd.add_argument(
        "--keep-na",
        action="append",
        default=[],
        metavar="COLUMN",
        help="keep NA and -999 in a column",
    )
    dry_run_cmd.add_argument(
        "--positional",
        action="store_true",
        help="match columns by position, not by name",
    )

    backfill_cmd = add_command("backfill", _backfill)
    load_file_cmd = add_command("load-file", _load_file)
    for subparser in (dry_run_cmd, replay_cmd, backfill_cmd):
        subparser.add_argument(
            "--report-dir",
            help="where the report goes, if not in the warehouse's findings folder",
        )
    backfill_cmd.add_argument("folder")
    load_file_cmd.add_argument("path")
    for subparser in (load_cmd, load_file_cmd):
        subparser.add_argument(
            "--force", action="store_true", help="load again what was loaded before"
        )
    for subparser in (manual_cmd, backfill_cmd, load_file_cmd):
        subparser.add_argument("--run-id")
    for subparser in (
        daily_cmd,
        add_command("gates", _run_quality_gates),
        add_command("refresh", _refresh),
    ):
        subparser.add_argument("--run-id", required=True)

    add_command("build", _build).add_argument(
        "--full-refresh", action="store_true", help="replace the fact, don't merge"
    )
    add_column_cmd = add_command("add-column", _add_column)
    add_column_cmd.add_argument("name")
    add_column_cmd.add_argument("type", choices=("bigint", "double", "string"))
    add_command("stale", _check_freshness)
    add_command("sql", _run_sql).add_argument("statement")
    query_cmd = add_command("query", _run_query, uses_warehouse=False)
    query_cmd.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    try:
        return (
            0
            if args.command(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except (DataError, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s: %s", type(error).__name__, error)
        return 1
