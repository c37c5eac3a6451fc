"""Command-line interface. Run ``python -m tallyhouse COMMAND``, or ``spark-submit`` a script that calls ``main``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import queries as audits
from tallyhouse.errors import LoadError
from tallyhouse.jobs import (
    backfill,
    catch_up,
    dimensions,
    erasure,
    facts,
    inferred_members,
    monthly_mart,
)
from tallyhouse.jobs import queries as jobs
from tallyhouse.jobs.ingest import ingest_customers
from tallyhouse.jobs.nightly import load_current_state, run_nightly
from tallyhouse.models import queries as models
from tallyhouse.networks import queries as networks
from tallyhouse.plans.alternative_dimensions import REPAIRED_DIMENSIONS
from tallyhouse.plans.dimensions import ALL_DIMENSIONS
from tallyhouse.plans.facts import by_banks_of_the_time
from tallyhouse.reports import queries as reports
from tallyhouse.reports.stored import STORED_REPORTS, StarSchema
from tallyhouse.session import build_session
from tallyhouse.sinks import Warehouse
from tallyhouse.sources import Sources
from tallyhouse.streaming.extracts import (
    AddressHistoryFeed,
    LatestAccountsFeed,
    LoanFactFeed,
    union_loan_and_account_streams,
)
from tallyhouse.streaming.feed import read_source_stream, start
from tallyhouse.streaming.payments import (
    ChannelTotalsFeed,
    PaymentFactFeed,
    RiskTotalsFeed,
)

DAILY_LOADS = {
    "balances": facts.BALANCE_LOAD,
    "loans": facts.LOAN_LOAD,
    "payments": facts.PAYMENT_LOAD,
}
BACKFILLS = {
    "balances": backfill.backfill_balances,
    "loans": backfill.backfill_loans,
    "payments": backfill.backfill_payments,
}
FEEDS = {
    "payments": (PaymentFactFeed, ["payments"]),
    "channel-totals": (
        lambda warehouse, sources: ChannelTotalsFeed(warehouse),
        ["payments"],
    ),
    "risk-totals": (
        lambda warehouse, sources: RiskTotalsFeed(warehouse, sources["crm_customers"]),
        ["payments"],
    ),
    "loans": (
        lambda warehouse, sources: LoanFactFeed(warehouse),
        ["loans", "bank_accounts"],
    ),
    "addresses": (
        lambda warehouse, sources: AddressHistoryFeed(warehouse),
        ["crm_customers"],
    ),
    "accounts": (
        lambda warehouse, sources: LatestAccountsFeed(warehouse),
        ["bank_accounts"],
    ),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (jobs, audits, reports, networks, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a load fails, so that a scheduler can detect the failure."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """load all dimensions and facts for one business day"""
    if args.current_state:
        load_current_state(
            *_open_sources_and_warehouse(spark, args), args.day, args.tables
        )
    else:
        run_nightly(
            spark,
            args.day,
            args.source,
            args.warehouse,
            args.tables,
            expect_extracts=args.expect_extracts,
        )


def _dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the dimensions for one day, or for all pending extracts"""
    sources, warehouse = _open_sources_and_warehouse(spark, args)
    days = (
        [args.day]
        if args.day
        else dimensions.get_pending_days(sources, warehouse.dimensions, args.tables)
    )
    dimensions.load_dimensions(
        sources,
        warehouse,
        days,
        args.tables,
        strict=args.strict,
        skip_missed=args.skip_missed,
    )


def _fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """load or reload one day of a fact table"""
    replace(DAILY_LOADS[args.fact], clears_empty_day=args.clear_if_empty).run(
        *_open_sources_and_warehouse(spark, args), args.day
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """backfill the full history of a fact table"""
    BACKFILLS[args.fact](*_open_sources_and_warehouse(spark, args))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """load all pending days for the dimensions and facts, and merge late-arriving payments"""
    catch_up.load_pending_days(*_open_sources_and_warehouse(spark, args), args.tables)
    catch_up.merge_missing_payments(
        *_open_sources_and_warehouse(spark, args), by_banks_of_the_time
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the balance and loan snapshots that have no successful run in the run log"""
    attempts = catch_up.resume_snapshots(*_open_sources_and_warehouse(spark, args))
    if errors := [str(attempt.error) for attempt in attempts if attempt.error]:
        raise LoadError("\n".join(errors))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """permanently erase the personal data of customers missing from the latest extract"""
    sources, warehouse = _open_sources_and_warehouse(spark, args)
    erasure.erase_departed(warehouse, sources["crm_customers"], args.max_shrinkage)


def _infer_members(spark: SparkSession, args: argparse.Namespace) -> None:
    """add placeholder versions for late-arriving dimension keys that facts already reference"""
    inferred_members.infer_members(Warehouse(spark, args.warehouse))


def _mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild the changed months of the monthly mart"""
    monthly_mart.refresh_mart(Warehouse(spark, args.warehouse))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """ingest customer extracts from a source directory of CSV files"""
    ingest_customers(args.source, Warehouse(spark, args.warehouse))


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """update a table by streaming the files that arrive in INBOX/<source table>"""
    sources, warehouse = _open_sources_and_warehouse(spark, args)
    make_feed, tables = FEEDS[args.feed]
    streams = [
        read_source_stream(spark, f"{args.inbox}/{table}", table, args.files_per_batch)
        for table in tables
    ]
    stream = (
        union_loan_and_account_streams(*streams) if args.feed == "loans" else streams[0]
    )
    start(make_feed(warehouse, sources), stream, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a report, audit, model or one-off job, and show or write its result"""
    query = discover_queries()[args.name]
    if args.day and "day" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} covers all days and takes no --day")
    _write_or_show(
        query(spark, args.source, **({"day": args.day} if args.day else {})),
        args.output,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a report against the warehouse for a date range, and show or write its result"""
    star_schema = StarSchema(
        Warehouse(spark, args.warehouse), args.first_day, args.last_day
    )
    _write_or_show(STORED_REPORTS[args.name](star_schema), args.output)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _open_sources_and_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Sources, Warehouse]:
    return Sources(spark, args.source), Warehouse(spark, args.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Load and query a bank's warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, handler: Callable, source: bool = True, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if source:
            subparser.add_argument(
                "--source", required=True, help="folder of the source tables"
            )
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="folder of the warehouse"
            )
        return subparser

    nightly_parser = add_command("nightly", _nightly)
    nightly_parser.add_argument("--day", required=True, **date_kwargs)
    nightly_parser.add_argument(
        "--expect-extracts",
        action="store_true",
        help="fail if nothing was extracted on the day",
    )
    nightly_parser.add_argument(
        "--current-state",
        action="store_true",
        help="the source tables have no extract_date",
    )

    dimensions_parser = add_command("dimensions", _dimensions)
    dimensions_parser.add_argument("--day", **date_kwargs)
    dimensions_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable identity-check date",
    )
    dimensions_parser.add_argument(
        "--skip-missed",
        action="store_true",
        help="give up the pending extracts before --day",
    )

    for subparser in (
        nightly_parser,
        dimensions_parser,
        add_command("catch-up", _catch_up),
    ):
        subparser.add_argument(
            "--repaired",
            dest="tables",
            action="store_const",
            const=REPAIRED_DIMENSIONS,
            default=ALL_DIMENSIONS,
            help="keep histories that never overlap and lookups that match the customers' ids",
        )

    fact_parser = add_command("fact", _fact)
    fact_parser.add_argument("fact", choices=DAILY_LOADS)
    fact_parser.add_argument("--day", required=True, **date_kwargs)
    fact_parser.add_argument(
        "--clear-if-empty",
        action="store_true",
        help="empty a stored day that the source lacks",
    )

    add_command("backfill", _backfill).add_argument("fact", choices=BACKFILLS)
    add_command("resume", _resume)
    add_command("erase", _erase).add_argument(
        "--max-shrinkage",
        type=float,
        default=erasure.MAX_SHRINKAGE,
        metavar="SHARE",
        help="refuse if the latest extract falls short of the largest by more than this (default %(default)s)",
    )
    add_command("infer-members", _infer_members, source=False)
    add_command("mart", _mart, source=False)
    add_command("ingest", _ingest)

    feed_parser = add_command("feed", _feed)
    feed_parser.add_argument("feed", choices=FEEDS)
    feed_parser.add_argument("--inbox", required=True)
    feed_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; else stop once all files are stored",
    )
    feed_parser.add_argument("--files-per-batch", type=int, metavar="N")

    query_parser = add_command("query", _query, warehouse=False)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--day", help="for the queries that are about one day", **date_kwargs
    )

    report_parser = add_command("report", _report, source=False)
    report_parser.add_argument("name", choices=STORED_REPORTS)
    report_parser.add_argument("--first-day", default=date.min, **date_kwargs)
    report_parser.add_argument("--last-day", default=date.max, **date_kwargs)

    for subparser in (query_parser, report_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else the first rows are shown",
        )
    return parser
