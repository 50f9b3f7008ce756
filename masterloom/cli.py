"""Build, publish and audit product master data. Paths may be anything that Spark can reach."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom import queries, schemas
from masterloom.config import AuditRules, MasterRules
from masterloom.operators.articles import get_sellable_articles
from masterloom.plans import rollback as revisions
from masterloom.plans.backfill import Backfill, summarize_published_versions
from masterloom.plans.monthly_run import MonthlyRun
from masterloom.plans.published_audit import audit_versions, with_monthly_period
from masterloom.plans.uploads import build_master_from_sheets
from masterloom.session import build_session, create_local_session
from masterloom.sinks.ledger import get_latest_entries, read_ledger
from masterloom.sinks.reports import write_report
from masterloom.sinks.versions import VersionStore
from masterloom.sources import files
from masterloom.sources.crosswalk import read_crosswalk
from masterloom.sources.sheets import CATALOG_SHEET_LAYOUT, ITEM_SHEET_LAYOUT
from masterloom.sources.tables import Tables, read_table
from masterloom.streaming.catalog import CatalogEditsJob, SellableArticlesJob
from masterloom.streaming.job import StreamJob
from masterloom.streaming.shop import DailyAuditJob, LatestShopPricesJob, PriceAlertsJob
from masterloom.streaming.trade_codes import TradeCodesJob
from masterloom.streaming.versions import MasterVersionsJob

log = logging.getLogger("masterloom")

STREAM_JOBS: dict[str, Callable[[Tables, argparse.Namespace], StreamJob]] = {
    MasterVersionsJob.name: lambda tables, args: MasterVersionsJob(
        tables, args.output, _load_master_rules(args)
    ),
    SellableArticlesJob.name: lambda tables, args: SellableArticlesJob(
        tables.spark, args.output
    ),
    CatalogEditsJob.name: lambda tables, args: CatalogEditsJob(
        tables.catalog, args.output
    ),
    TradeCodesJob.name: lambda tables, args: TradeCodesJob(
        get_sellable_articles(tables.catalog), args.output
    ),
    LatestShopPricesJob.name: lambda tables, args: LatestShopPricesJob(
        tables.spark, args.output
    ),
    PriceAlertsJob.name: lambda tables, args: PriceAlertsJob(
        get_sellable_articles(tables.catalog),
        args.output,
        _get_run_date(args),
        _load_audit_rules(args),
    ),
    DailyAuditJob.name: lambda tables, args: DailyAuditJob(
        get_sellable_articles(tables.catalog),
        args.output,
        _get_run_date(args),
        _load_audit_rules(args),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 for unusable input; a failed audit is not an error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(
            create_local_session(args.local) if args.local else build_session(), args
        )
    except schemas.InputError as error:
        log.error("%s", error)
        return 1
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive one catalog export, publish and log its master, and audit its prices."""
    if args.shop_prices:
        readings = read_table(spark, args.shop_prices, schemas.READINGS)
    else:
        readings = schemas.create_empty_df(spark, schemas.READINGS)
    job = MonthlyRun(
        catalog=files.read_catalog(spark, args.catalog, args.format),
        item_master=files.read_item_master(spark, args.item_master, args.format),
        crosswalk=read_crosswalk(spark, args.crosswalk),
        readings=readings,
        root=args.output,
        run_date=args.run_date,
        rules=_load_master_rules(args),
        audit_rules=_load_audit_rules(args),
        with_sheet=args.sheet,
    )
    print(json.dumps(job.run().first().asDict()))


def sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn folders of CSV uploads into a CSV master, setting bad lines and files aside."""
    master = build_master_from_sheets(
        files.read_records(spark, args.catalog, CATALOG_SHEET_LAYOUT),
        files.read_records(spark, args.item_master, ITEM_SHEET_LAYOUT),
        read_crosswalk(spark, args.crosswalk),
        args.output,
        rules=_load_master_rules(args),
    )
    print(json.dumps({"articles": master.count()}))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive all deliveries, then publish and log the versions that are still missing."""
    tables = Tables(spark, args.data)
    job = Backfill.of(tables, args.output, _load_master_rules(args), archives=True)
    job.run(tables.history, args.installments)
    summary = summarize_published_versions(job.store).orderBy("period", "currency")
    summary.show(len(job.store.published()), truncate=False)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit one published version against shop prices, and replace its worklist and verdict."""
    store = VersionStore(spark, args.output)
    wanted = args.period, args.currency
    versions = [
        found for found in store.published() if (found.period, found.currency) == wanted
    ]
    if not versions:
        raise schemas.InputError(
            f"no version of {args.period} in {args.currency} is published"
        )
    readings = with_monthly_period(
        read_table(spark, args.shop_prices, schemas.READINGS)
    )
    if args.any_month:
        readings = readings.withColumn("period", F.lit(args.period))
    verdict = audit_versions(store, versions, readings, _load_audit_rules(args))
    print(json.dumps(verdict.first().asDict()))


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the published versions back as they stood at a moment, rebuilding from the archive."""
    job = Backfill.of(Tables(spark, args.data), args.output, _load_master_rules(args))
    _print_versions(revisions.roll_back(job, args.to, args.request))


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take chosen runs out of publication until they are reinstated."""
    store = VersionStore(spark, args.output)
    _print_versions(
        revisions.withdraw(
            store, _build_run_filter(args), _create_backfill(spark, args), args.request
        )
    )


def reinstate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring withdrawn runs back, and publish each unless a more recent one holds its version."""
    store = VersionStore(spark, args.output)
    _print_versions(
        revisions.reinstate(
            store, _build_run_filter(args), _create_backfill(spark, args), args.request
        )
    )


def undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take back one monthly run. Its version returns to the run before it, or is removed."""
    store = VersionStore(spark, args.output)
    _print_versions(
        revisions.undo_run(
            store, args.run_date, args.currency, _create_backfill(spark, args)
        )
    )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each version's last log entry, which says what is published."""
    _print_versions(get_latest_entries(read_ledger(spark, args.output)))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in an inbox."""
    job = STREAM_JOBS[args.job](Tables(spark, args.data), args)
    job.start(args.inbox, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query by name, store its result under OUTPUT/reports and show the first rows."""
    function = queries.get_available_queries()[args.name]
    accepted = inspect.signature(function).parameters
    given = {"root": args.output, "run_date": args.run_date}
    options = {
        name: value for name, value in given.items() if value and name in accepted
    }
    for name, section in (("rules", "master"), ("audit_rules", "audit")):
        if name in accepted:
            options[name] = replace(
                accepted[name].default, **_load_rules_section(args, section)
            )
    write_report(function(spark, args.data, **options), args.output, args.name).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="masterloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    parsers = {}
    deciding = [withdraw, reinstate]
    for command in (
        run,
        sheets,
        backfill,
        audit,
        rollback,
        *deciding,
        undo,
        status,
        watch,
        query,
    ):
        about = command.__doc__
        parsers[command] = commands.add_parser(
            command.__name__, help=about, description=about
        )
        parsers[command].set_defaults(command=command)

    def option(users: Sequence[Callable], name: str, about: str, **details) -> None:
        for user in users:
            parsers[user].add_argument(name, help=about, **details)

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    option(
        [query],
        "name",
        "one of: %(choices)s",
        choices=queries.get_available_queries(),
        metavar="NAME",
    )
    option([watch], "job", "one of: %(choices)s", choices=STREAM_JOBS, metavar="JOB")
    option(
        [run, sheets], "--catalog", "catalog export: a file or a folder", required=True
    )
    option(
        [run, sheets], "--item-master", "trade codes: a file or a folder", required=True
    )
    option(
        [run, sheets], "--crosswalk", "ECLASS crosswalk, Parquet or .csv", required=True
    )
    option(
        [backfill, rollback, watch, query],
        "--data",
        "folder of input tables",
        required=True,
    )
    option(
        list(parsers),
        "--output",
        "root folder for everything that is stored",
        required=True,
    )
    option([run], "--run-date", "the day that names the version", required=True, **day)
    option(
        [watch, query], "--run-date", "the day from which the catalog applies", **day
    )
    option(
        [run],
        "--shop-prices",
        "Parquet readings; without them, audit the worklist by hand",
    )
    option(
        [run],
        "--format",
        "of catalog and items",
        choices=files.FORMATS,
        default="parquet",
    )
    option([run], "--sheet", "also export the master as CSV", action="store_true")
    option(
        [backfill],
        "--installments",
        "number of separately saved steps",
        type=int,
        default=1,
    )
    option([audit], "--period", "the version's month", required=True, metavar="YYYY-MM")
    option([audit], "--currency", "the version's currency, like EUR", required=True)
    option([audit], "--shop-prices", "Parquet readings", required=True)
    option(
        [audit], "--any-month", "also use readings of other months", action="store_true"
    )
    option(
        [rollback],
        "--to",
        "the moment to restore",
        required=True,
        type=datetime.fromisoformat,
    )
    option(
        [rollback, *deciding],
        "--request",
        "a name under which this is decided only once",
    )
    option(
        [*deciding, undo],
        "--data",
        "folder of item master and crosswalk, to rebuild versions",
    )
    for command in deciding:
        choice = parsers[command].add_mutually_exclusive_group(required=True)
        choice.add_argument(
            "--delivery", help="the deliveries with these ids", type=int, nargs="+"
        )
        choice.add_argument("--run-date", help="the monthly runs of this day", **day)
        choice.add_argument(
            "--since", help="all runs from then on", type=datetime.fromisoformat
        )
    option([undo], "--run-date", "the day of the run", required=True, **day)
    option([undo], "--currency", "the run's currency, if that day had several")
    option(
        [watch], "--inbox", "folder in which new Parquet files appear", required=True
    )
    option([watch], "--every", "keep running at this interval, like '1 minute'")
    option(list(parsers), "--rules", 'JSON file: {"master": {}, "audit": {}}')
    option(
        list(parsers), "--local", "run on this machine alone", type=int, metavar="CORES"
    )
    return parser


def _build_run_filter(args: argparse.Namespace) -> Column:
    if args.delivery:
        return F.col("delivery_id").isin(args.delivery)
    if args.run_date:
        return revisions.is_monthly_run(args.run_date)
    return F.col("run_at") >= revisions.timestamp_ntz_literal(args.since)


def _create_backfill(spark: SparkSession, args: argparse.Namespace) -> Backfill | None:
    if not args.data:
        return None
    return Backfill.of(Tables(spark, args.data), args.output, _load_master_rules(args))


def _print_versions(versions: DataFrame) -> None:
    for version in versions.orderBy("period", "currency").collect():
        print(json.dumps(version.asDict(), default=str))


def _load_master_rules(args: argparse.Namespace) -> MasterRules:
    return MasterRules(**_load_rules_section(args, "master"))


def _load_audit_rules(args: argparse.Namespace) -> AuditRules:
    return AuditRules(**_load_rules_section(args, "audit"))


def _load_rules_section(args: argparse.Namespace, section: str) -> dict:
    return (
        json.loads(Path(args.rules).read_bytes()).get(section, {}) if args.rules else {}
    )


def _get_run_date(args: argparse.Namespace) -> date:
    if args.run_date is None:
        raise schemas.InputError(f"{args.job} needs --run-date")
    return args.run_date
