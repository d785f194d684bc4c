"""The command line: ``python -m wardlake <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cache, partial
from threading import Event

from wardlake import catalog
from wardlake.plans.continuous import ContinuousRefresh
from wardlake.plans.daily import DailyRun
from wardlake.plans.refresh import Refresh
from wardlake.plans.views import ViewLayout, publish_catalog
from wardlake.quality.ledger import RunLedger, flow_checks
from wardlake.quality.validation import (
    MAX_SNAPSHOT_AGE_HOURS,
    ValidationFailed,
    require_passing,
    validate,
)
from wardlake.session import build_session
from wardlake.sources.dataset import Dataset
from wardlake.sources.drop_folder import DropFolder
from wardlake.sources.files import Location
from wardlake.sources.landing import LandingArea
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import AppendTable
from wardlake.sources.warehouse import Warehouse, open_warehouse
from wardlake.streaming.dedup import Lateness
from wardlake.streaming.ingest import drop_folder_job

log = logging.getLogger("wardlake")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return open_warehouse(build_session(args.master), args.warehouse)


def _open_landing_area(args: argparse.Namespace) -> LandingArea:
    return LandingArea(Location(build_session(args.master), args.landing))


def _list(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query, and show or save its result."""
    query = catalog.queries()[args.name]
    takes_clock = args.as_of and "as_of" in inspect.signature(query).parameters
    clock = {"as_of": args.as_of} if takes_clock else {}
    result = query(build_session(args.master), args.data, **clock)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _daily(args: argparse.Namespace) -> None:
    """Run the daily job; fails at the end if validation does."""
    warehouse = _open_warehouse(args)
    inputs = Dataset(warehouse.spark, args.data)
    job = DailyRun(
        inputs,
        _open_landing_area(args),
        warehouse,
        ViewLayout.split(args.views),
        args.as_of,
    )
    require_passing(job.run())


def _refresh(args: argparse.Namespace) -> None:
    """Bring the warehouse up to date with the landing area, once or until terminated."""
    warehouse = _open_warehouse(args)
    lateness = Lateness(timedelta(hours=args.late_after), args.forget_ids)
    refresh = Refresh(_open_landing_area(args), warehouse, lateness, args.batch_bytes)
    publish = cache(partial(publish_catalog, warehouse, ViewLayout.split(args.views)))
    if args.every is None:
        refresh.run(args.as_of)
        publish()
        return
    stop = Event()
    signal.signal(signal.SIGTERM, lambda *_: stop.set())
    with ContinuousRefresh(
        refresh, timedelta(seconds=args.every), after_gold=publish
    ) as service:
        service.serve(stop)


def _ingest(args: argparse.Namespace) -> None:
    """Take the new JSON and CSV files of a drop folder through bronze to silver vitals."""
    folder, tables = (
        Location(build_session(args.master), uri) for uri in (args.folder, args.tables)
    )
    bronze, silver = (
        AppendTable(tables / f"{layer}_vitals") for layer in ("bronze", "silver")
    )
    drop_folder_job(DropFolder(folder), bronze, silver).catch_up()


def _validate(args: argparse.Namespace) -> None:
    """Run every deployment check; fails once, after showing all results."""
    warehouse = _open_warehouse(args)
    lines = RunLedger(warehouse).account(args.run_id) if args.run_id else None
    checks = validate(warehouse.spark, warehouse.snapshot(), args.as_of, args.max_age)
    report = materialize(checks.unionByName(flow_checks(warehouse, args.as_of, lines)))
    if lines is not None:
        lines.show(truncate=False)
    report.show(truncate=False)
    require_passing(report)


def _superseded(args: argparse.Namespace) -> None:
    """Print the table versions that newer ones have replaced. Nothing is deleted."""
    for folder in _open_warehouse(args).superseded():
        print(folder.uri)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        arguments.set_defaults(action=action)
        return arguments

    command(_list)
    query = command(_query)
    query.add_argument("name", choices=catalog.queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="a warehouse, or a folder of input tables"
    )
    query.add_argument(
        "--as-of", type=_instant, help="the clock, for queries that read one"
    )
    query.add_argument("--save", help="a new folder to write the result to as Parquet")
    query.add_argument("--rows", type=int, default=20, help="rows to show")

    daily, refresh, check, superseded = map(
        command, (_daily, _refresh, _validate, _superseded)
    )
    for arguments in (daily, refresh, check, superseded):
        arguments.add_argument("--warehouse", required=True)
    for arguments in (daily, refresh, check):
        arguments.add_argument("--as-of", type=_instant, default=datetime.now(UTC))
    for arguments in (daily, refresh):
        arguments.add_argument("--landing", required=True)
        arguments.add_argument(
            "--views", default="wardlake", help="prefix of the view schemas"
        )
    daily.add_argument(
        "--data", required=True, help="the folder of the day's input tables"
    )
    refresh.add_argument("--every", type=float, metavar="SECONDS", help="keep running")
    refresh.add_argument("--late-after", type=float, default=24, metavar="HOURS")
    refresh.add_argument(
        "--forget-ids", action="store_true", help="bound the memory of seen ids"
    )
    refresh.add_argument(
        "--batch-bytes", type=int, help="work off a backlog in batches this large"
    )
    check.add_argument("--run-id", help="also account for the rows of this daily run")
    check.add_argument(
        "--max-age", type=float, default=MAX_SNAPSHOT_AGE_HOURS, metavar="HOURS"
    )
    ingest = command(_ingest)
    ingest.add_argument("--folder", required=True, help="the drop folder")
    ingest.add_argument(
        "--tables", required=True, help="where the two vitals tables are kept"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(args)
    except ValidationFailed as failure:
        log.error("validation failed: %s", failure)
        return 1
    return 0
