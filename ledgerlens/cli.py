"""Load, analyse and monitor a ledger of bank transfers."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import (
    archiving,
    compaction,
    loading,
    publishing,
    relabelling,
    repairing,
    requests,
    screening,
)
from ledgerlens.jobs.register import FileRegistry
from ledgerlens.operators.casework import queries as casework
from ledgerlens.operators.detectors import queries as detectors
from ledgerlens.operators.detectors.risk import DEFAULT_POLICY, RiskPolicy
from ledgerlens.operators.learning import queries as learning
from ledgerlens.operators.network import queries as network
from ledgerlens.operators.quality import queries as quality
from ledgerlens.operators.reports import queries as reports
from ledgerlens.operators.sketches import queries as sketches
from ledgerlens.operators.views import catalog
from ledgerlens.operators.views import queries as views
from ledgerlens.session import build_session
from ledgerlens.sources.delivery import DeliveryError
from ledgerlens.sources.ledger_store import LedgerStore
from ledgerlens.sources.tables import open_ledger
from ledgerlens.streaming import alerts, bursts, feeds, totals
from ledgerlens.streaming.inbox import read_inbox
from ledgerlens.streaming.loading import ContinuousLoad

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reports,
        views,
        detectors,
        casework,
        quality,
        network,
        sketches,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}

STREAMS = {
    "load": ContinuousLoad,
    "daily-volume": totals.DailyCurrencyVolume,
    "compliance-totals": totals.ComplianceTotals,
    "fan-alerts": alerts.FanAlerts,
    "structuring-alerts": alerts.StructuringAlerts,
    "rapid-movement": alerts.RapidMovementAlerts,
    "activity-bursts": bursts.ActivityBursts,
}
STREAMS_WITH_LEDGER = {
    "auditor-alerts": feeds.AuditorAlerts,
    "unusual-fx": feeds.UnusualRateAlerts,
}


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered text files into a new or existing ledger."""
    options = loading.LoadOptions(skip_stored=args.skip_stored)
    report = loading.load_delivery(
        spark, args.files, args.ledger, args.patterns, options, args.label
    )
    print(json.dumps(asdict(report)))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a ledger from a folder of Parquet tables."""
    LedgerStore(spark, args.ledger).import_tables(open_ledger(spark, args.tables))


def _relabel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Correct stored labels from the pattern links."""
    return relabelling.relabel(LedgerStore(spark, args.ledger))


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List what each delivered file held and added."""
    return FileRegistry(LedgerStore(spark, args.ledger)).read()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge small batches of transfers, and print the folders that are no longer needed."""
    for folder in compaction.compact(LedgerStore(spark, args.ledger), args.target_rows):
        print(folder)


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove repeated transfers and mend every foreign key."""
    return repairing.repair(LedgerStore(spark, args.ledger))


def _close(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the transfers before a day to an archive and carry their balances forward."""
    store = LedgerStore(spark, args.ledger)
    archiving.close_period(store, args.archive, args.day)
    return archiving.balances(store)


def _requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a CSV file of requests: report, request_id, account_id, first_day, last_day."""
    asked = spark.read.csv(
        args.requests, requests.REQUEST_SCHEMA, header=True, mode="FAILFAST"
    )
    requests.answer_requests(open_ledger(spark, args.ledger), asked, args.output)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the ten standard reports."""
    published = publishing.publish_reports(open_ledger(spark, args.ledger), args.output)
    return publishing.summarize_reports(published)


def _role_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the customer, teller and auditor reports."""
    publishing.publish_role_reports(open_ledger(spark, args.ledger), args.output)


def _detect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the findings of all detectors, the risk scores and the work list."""
    return publishing.publish_findings(
        open_ledger(spark, args.ledger), args.output, args.policy
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the accounts whose risk score a delivery changes."""
    ledger = open_ledger(spark, args.ledger)
    return screening.screen_delivery(ledger, args.files, args.output, args.policy)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one report, view, detector, search or model by name."""
    return ANALYSES[args.name](spark, args.ledger)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the ledger's tables and role views."""
    names = [*catalog.SQL_TABLES, *catalog.VIEWS]
    mentioned = [name for name in names if name.lower() in args.query.lower()]
    catalog.publish(open_ledger(spark, args.ledger), mentioned)
    return spark.sql(args.query)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a result current from the Parquet files that arrive in an inbox."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.output)
    else:
        job = STREAMS_WITH_LEDGER[args.job](
            spark, args.output, open_ledger(spark, args.ledger)
        )
    job.start(
        read_inbox(spark, args.inbox, job.source_table), args.every
    ).awaitTermination()
    return job.read()


def _policy_file(path: str) -> RiskPolicy:
    try:
        return RiskPolicy(**json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str, **options) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        for argument in positional:
            added.add_argument(argument)
        added.add_argument(
            "--save", metavar="FOLDER", help="write the returned rows as Parquet"
        )
        added.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        added.set_defaults(run=run)
        return added

    load = command(_load, "files", "ledger")
    load.add_argument(
        "--patterns", help="pattern files; without them labels are placeholders"
    )
    load.add_argument(
        "--skip-stored", action="store_true", help="leave out known transfers"
    )
    load.add_argument(
        "--label", help="a name for this load, to load the same files again"
    )
    command(_import, "tables", "ledger")
    command(_relabel, "ledger")
    command(_files, "ledger")
    compact = command(_compact, "ledger")
    compact.add_argument(
        "--target-rows", type=int, default=compaction.DEFAULT_TARGET_ROWS
    )
    command(_repair, "ledger")
    command(_close, "ledger", "archive").add_argument("day", type=date.fromisoformat)
    command(_requests, "ledger", "requests", "output")
    command(_reports, "ledger", "output")
    command(_role_reports, "ledger", "output")
    detect = command(_detect, "ledger", "output")
    screen = command(_screen, "ledger", "files", "output")
    for scoring in (detect, screen):
        scoring.add_argument(
            "--policy",
            type=_policy_file,
            default=DEFAULT_POLICY,
            help="thresholds, as a JSON file",
        )
    analyse = command(
        _analyse,
        "ledger",
        epilog="\n".join(f"{name:30} {run.__doc__}" for name, run in ANALYSES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    analyse.add_argument("name", choices=ANALYSES, metavar="name")
    command(_sql, "ledger", "query")
    stream = command(_stream, "inbox", "output")
    stream.add_argument("job", choices=[*STREAMS, *STREAMS_WITH_LEDGER])
    stream.add_argument(
        "--ledger", help=f"needed by {' and '.join(STREAMS_WITH_LEDGER)}"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; otherwise catch up and stop"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job in STREAMS_WITH_LEDGER and not args.ledger:
        parser.error(f"{args.job} needs --ledger")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.local), args
        )
    except (DeliveryError, FileExistsError) as error:
        print(f"ledgerlens: {error}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
