"""Command-line interface: ``python -m ledgerwright <job> --data FOLDER --out FOLDER ...``."""

import argparse
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.plans.backfill import HistoryBackfill
from ledgerwright.plans.cycle import run_audit_cycle
from ledgerwright.plans.database_cycle import run_database_cycle
from ledgerwright.plans.loads import validate_ledger
from ledgerwright.plans.outputs import Outputs
from ledgerwright.session import build_session
from ledgerwright.settings import AuditRun, ReportSettings
from ledgerwright.sources.extracts import Journals, Ledger, Routing, read_table
from ledgerwright.sources.workspace import discarding_intermediates
from ledgerwright.streaming.feeds import read_feed
from ledgerwright.streaming.live import live_issues


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _cycle(
    spark: SparkSession, run: AuditRun, options: argparse.Namespace
) -> DataFrame:
    """Audit, repair and queue the digests of one run date; resumes a run that stopped."""
    settings = ReportSettings(**_read_json(options.settings))
    routing = Routing.read(spark, options.data)
    if not options.database:
        return run_audit_cycle(
            Ledger.read(spark, options.data), routing, run, settings, options.out
        )
    connection = _read_json(options.database)
    rules = read_table(spark, options.data, "account_rules")
    return run_database_cycle(
        connection, rules, routing, run, settings, options.out, options.connections
    )


def _validate(
    spark: SparkSession, run: AuditRun, options: argparse.Namespace
) -> DataFrame:
    """Check an extract for defects and store the keys of the failing rows."""
    return validate_ledger(options.data, Outputs(spark, options.out), run.tag)


def _backfill(
    spark: SparkSession, run: AuditRun, options: argparse.Namespace
) -> DataFrame:
    """Audit the months of invoiced history that have not been audited yet."""
    history = HistoryBackfill(
        Ledger.read(spark, options.data), run, options.out
    ).complete()
    return history.groupBy("period").count().orderBy("period")


def _follow(
    spark: SparkSession, run: AuditRun, options: argparse.Namespace
) -> DataFrame:
    """Bring the live issues table up to date with the change feeds."""
    feeds = Journals(
        read_feed(spark, options.data, "line_changes"),
        read_feed(spark, options.data, "header_changes"),
    )
    job = live_issues(
        feeds,
        Ledger.read(spark, options.data),
        run,
        f"{options.out}/live_issues/{run.tag}",
    )
    return job.catch_up().groupBy("status").count().orderBy("status")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerwright", description="Audit and repair trade-in allowance accounts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in {
        "cycle": _cycle,
        "validate": _validate,
        "backfill": _backfill,
        "follow": _follow,
    }.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            required=True,
            help="folder of source tables, each as <name>.parquet",
        )
        command.add_argument(
            "--out", required=True, help="folder for the tables that the job stores"
        )
        command.add_argument(
            "--run-date", required=True, type=date.fromisoformat, help="yyyy-mm-dd"
        )
        command.add_argument(
            "--lookback-days", type=int, default=AuditRun.lookback_days
        )
        if job is _cycle:
            command.add_argument(
                "--settings",
                required=True,
                help="JSON file with the fields of ReportSettings",
            )
            command.add_argument(
                "--database",
                help="JSON file with url, user and password: audit and repair there",
            )
            command.add_argument(
                "--connections",
                type=int,
                default=8,
                help="parallel reads of each database table",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its summary, one JSON object per line."""
    options = build_parser().parse_args(argv)
    run = AuditRun(options.run_date, options.lookback_days)
    spark = build_session()
    with discarding_intermediates(spark):
        for row in options.job(spark, run, options).collect():
            print(json.dumps(row.asDict(), default=str))
