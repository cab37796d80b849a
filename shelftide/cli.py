"""The command line. A command exits with 1 if its input is missing or its job found errors."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta, timezone
from inspect import signature
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftide.analytics.lookups import ALL, Selection
from shelftide.analytics.statements import run_statement
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from shelftide.operators.products import UPSERT_RULES
from shelftide.plans import (
    archive,
    closing,
    loading,
    lookups,
    maintenance,
    migration,
    publishing,
    summaries,
    transfer,
)
from shelftide.plans.audit import audit_constraints
from shelftide.plans.deletion import apply_deletes
from shelftide.plans.notifications import COOLDOWN_PERIOD, fill_outbox
from shelftide.plans.rollups import MONTHLY_PRICES
from shelftide.queries import all_queries
from shelftide.schemas import CORE_TABLES
from shelftide.session import build_session
from shelftide.sources.database import Database
from shelftide.sources.feeds import ADAPTERS
from shelftide.sources.records import parse_custom_records
from shelftide.sources.responses import read_response_folder
from shelftide.sources.scratch import scratch_scope
from shelftide.sources.store import Store, open_tables
from shelftide.sources.tables import read_landed_files
from shelftide.streaming import prices
from shelftide.streaming.alert_counts import alert_counts_job
from shelftide.streaming.feeds import feed_load_job
from shelftide.streaming.runner import StreamJob

log = logging.getLogger(__name__)

ROWS_SHOWN = 100


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(ROWS_SHOWN, truncate=60)


def _thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.drop_pct, args.increase_pct)


def _build_database(args: Namespace) -> Database:
    return Database(
        args.url,
        json.loads(args.options.read_text()) if args.options else {},
        args.connections,
    )


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """A JSON value as the kind of object that it replaces: a date, a time, a selection or thresholds."""
    if isinstance(default, date):
        return type(default).fromisoformat(value)
    return type(default)(**value) if is_dataclass(default) else value


def _build_stream_jobs(thresholds: Thresholds) -> dict[str, StreamJob]:
    jobs = [
        feed_load_job(thresholds=thresholds),
        prices.price_alerts_job(thresholds),
        prices.unique_prices_job(),
        prices.current_prices_job(),
        prices.daily_prices_job(),
        prices.stock_out_streaks_job(),
        alert_counts_job(),
    ]
    return {job.name: job for job in jobs}


def init(spark: SparkSession, args: Namespace) -> None:
    """Set up a store, empty or from existing tables. Tables that it has already stay."""
    store = Store(spark, args.store)
    if args.link:
        store.link(open_tables(spark, args.link))
    if args.copy:
        source = open_tables(spark, args.copy)
        transfer.import_tables(store, {name: source.read(name) for name in CORE_TABLES})
    transfer.create_missing_tables(store)
    _show_or_write(transfer.inventory(store))


def load_feeds(spark: SparkSession, args: Namespace) -> bool:
    """Load landed feed payloads, raise alerts and log the runs. Start it again to resume."""
    store = Store(spark, args.store)
    if args.responses:
        wanted = col("feed_format").isin(*ADAPTERS) & (
            col("source").isin(args.source) if args.source else True
        )
        payloads = read_response_folder(store, args.input, wanted)
    else:
        payloads = read_landed_files(spark, args.input, "feed_payloads", args.format)
    report = summaries.load_feeds_with_summary(
        store,
        payloads,
        args.base_urls,
        sources=args.source,
        thresholds=_thresholds(args),
    )
    _show_or_write(report.orderBy("is_total", "source"))
    return not report.filter("errors > 0").isEmpty()


def load_catalogs(spark: SparkSession, args: Namespace) -> None:
    """Load the JSON catalog files of a folder that were not loaded yet."""
    store = Store(spark, args.store)
    report = summaries.load_catalogs_with_summary(
        store, args.folder, args.base_urls, thresholds=_thresholds(args)
    )
    _show_or_write(report.orderBy("is_total", "source"))


def load_records(spark: SparkSession, args: Namespace) -> None:
    """Load product records from your own collectors."""
    records = parse_custom_records(
        read_landed_files(spark, args.input, "scraped_records", args.format)
    )
    store = Store(spark, args.store)
    closing.refresh_closing_prices(store)
    _show_or_write(loading.load_records(store, records, _thresholds(args)).report)


def upsert_products(spark: SparkSession, args: Namespace) -> None:
    """Apply product updates."""
    store = Store(spark, args.store)
    updates = read_landed_files(spark, args.input, "product_updates", args.format)
    if args.log_changes:
        print(
            f"{maintenance.upsert_products_with_log(store, updates).count} changes logged"
        )
    else:
        maintenance.upsert_products(store, updates, UPSERT_RULES[args.rule])


def add_prices(spark: SparkSession, args: Namespace) -> None:
    """Add observations to the price history."""
    job = maintenance.upsert_prices if args.correct else maintenance.insert_prices
    job(
        Store(spark, args.store),
        read_landed_files(spark, args.input, "price_updates", args.format),
    )


def apply_requests(spark: SparkSession, args: Namespace) -> None:
    """Carry out admin requests: first additions, then upserts, then deletes."""
    store = Store(spark, args.store)
    requests = read_landed_files(spark, args.input, "admin_requests", args.format)
    maintenance.register_dimensions(store, requests)
    maintenance.upsert_competitors(store, requests)
    apply_deletes(store, requests)


def patch_attributes(spark: SparkSession, args: Namespace) -> None:
    """Apply a JSON merge patch to the products that meet a condition."""
    maintenance.patch_attributes(Store(spark, args.store), args.patch, args.condition)


def detect_alerts(spark: SparkSession, args: Namespace) -> None:
    """Store the alerts that the whole price history raises and that are missing."""
    print(
        f"{maintenance.backfill_alerts(Store(spark, args.store), _thresholds(args)).count} alerts written"
    )


def check(spark: SparkSession, args: Namespace) -> bool:
    """Count and quarantine the stored rows that break a rule of the schema."""
    report = audit_constraints(Store(spark, args.store))
    _show_or_write(report.orderBy("table_name", "rule"))
    return not report.filter("violations > 0").isEmpty()


def close_history(spark: SparkSession, args: Namespace) -> None:
    """Store closing prices, so that later loads need not read the whole price history."""
    closing.snapshot_closing_prices(Store(spark, args.store), args.open_days)


def archive_history(spark: SparkSession, args: Namespace) -> None:
    """Move old observations from the price history to the archive."""
    print(
        f"{archive.archive_history(Store(spark, args.store), args.before)} observations archived"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a whole table, which also lays a linked one out by month and bucket."""
    Store(spark, args.store).compact(args.table)


def look_up(spark: SparkSession, args: Namespace) -> None:
    """Show products by sku or id, with their last prices and their alerts."""
    column, values = ("sku", args.sku) if args.sku else ("id", args.id)
    requests = spark.tvf.explode(lit(values)).toDF(column)
    _show_or_write(
        lookups.look_up_products(open_tables(spark, args.store), requests), args.output
    )


def brand_coverage(spark: SparkSession, args: Namespace) -> None:
    """Show how much of some brands' ranges each competitor carries, offers and sells cheapest."""
    _show_or_write(
        lookups.brand_coverage(open_tables(spark, args.store), args.brands), args.output
    )


def refresh_rollup(spark: SparkSession, args: Namespace) -> None:
    """Bring the monthly price figures up to date, reading only the months that changed."""
    store = Store(spark, args.store)
    MONTHLY_PRICES.refresh(store, store)


def notify(spark: SparkSession, args: Namespace) -> None:
    """Fold the stored alerts into the outbox of notifications. Nothing is delivered."""
    written = fill_outbox(Store(spark, args.store), timedelta(hours=args.quiet_hours))
    print(f"{written.count} notifications written")


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Write the core tables as the production schema accepts them, and count what was held back."""
    id_map = migration.migrate(
        open_tables(spark, args.store), Store(spark, args.output)
    )
    _show_or_write(
        id_map.groupBy("table_name", "reason").count().orderBy("table_name", "reason")
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from the files that arrive in a folder."""
    job = _build_stream_jobs(_thresholds(args))[args.job]
    job.start(
        Store(spark, args.store), args.input, args.interval, args.format
    ).awaitTermination()


def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the standard price reports."""
    tables = open_tables(spark, args.store)
    output = Store(spark, args.output)
    _show_or_write(publishing.publish_reports(tables, output, args.as_of))
    if args.views_in:
        publishing.expose_as_views(output, args.views_in)


def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's panels and headline figures."""
    selections = {
        "all": Selection(),
        "chosen": Selection(args.category or [ALL], args.competitor or [ALL]),
    }
    tables = open_tables(spark, args.store)
    output = Store(spark, args.output)
    _show_or_write(publishing.refresh_dashboard(tables, output, selections, args.as_of))
    if args.views_in:
        publishing.expose_as_views(output, args.views_in)


def refresh_panels(spark: SparkSession, args: Namespace) -> None:
    """Publish the five panels that follow the category and competitor filters."""
    selection = Selection(args.category or [ALL], args.competitor or [ALL])
    tables = open_tables(spark, args.store)
    output = Store(spark, args.output)
    publishing.refresh_filtered_panels(
        tables, output, selection, args.product, args.search
    )
    if args.views_in:
        publishing.expose_as_views(output, args.views_in)


def compare_articles(spark: SparkSession, args: Namespace) -> None:
    """Publish each product's article, and what every competitor asks for it now."""
    tables = open_tables(spark, args.store)
    output = Store(spark, args.output)
    _show_or_write(publishing.publish_article_prices(tables, output))
    if args.views_in:
        publishing.expose_as_views(output, args.views_in)


def export_db(spark: SparkSession, args: Namespace) -> bool:
    """Export the core tables over JDBC, replacing an earlier export, and verify the copy."""
    tables = open_tables(spark, args.store)
    database = _build_database(args)
    transfer.export_tables(tables, database)
    report = transfer.verify_export(tables, database)
    _show_or_write(report)
    return not report.filter("changed_rows > 0").isEmpty()


def import_db(spark: SparkSession, args: Namespace) -> None:
    """Set up a store from the core tables of a database."""
    store = Store(spark, args.store)
    transfer.import_tables(store, transfer.read_database(spark, _build_database(args)))
    _show_or_write(transfer.inventory(store))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only statement over the tables and views."""
    _show_or_write(
        run_statement(open_tables(spark, args.store), args.statement, args.values),
        args.output,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query."""
    function = all_queries()[args.name]
    defaults = {
        name: parameter.default
        for name, parameter in signature(function).parameters.items()
    }
    arguments = {
        name: _coerce_to_default_type(defaults.get(name), value)
        for name, value in args.arguments.items()
    }
    _show_or_write(function(spark, args.store, **arguments), args.output)


def build_parser() -> ArgumentParser:
    """All commands. Each is named after the function that runs it."""
    landed, alerting, shops, published, dated, filtered, database, result = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    landed.add_argument("input", help="file or folder with the incoming rows")
    landed.add_argument(
        "--format", choices=["parquet", "orc", "json"], default="parquet"
    )
    alerting.add_argument("--drop-pct", type=float, default=DEFAULT_THRESHOLDS.drop_pct)
    alerting.add_argument(
        "--increase-pct", type=float, default=DEFAULT_THRESHOLDS.increase_pct
    )
    shops.add_argument(
        "--base-urls",
        type=json.loads,
        help="JSON object with the addresses of new sources",
    )
    published.add_argument("output", help="root folder of the published tables")
    published.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="also keep a catalog view of each table there",
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    filtered.add_argument("--category", action="append")
    filtered.add_argument("--competitor", action="append")
    database.add_argument("url", help="JDBC address")
    database.add_argument(
        "--options",
        type=Path,
        help="JSON file with JDBC options such as user and password",
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    result.add_argument(
        "--output",
        help=f"new folder for all rows as Parquet, instead of showing {ROWS_SHOWN}",
    )

    parser = ArgumentParser(
        prog="shelftide", description="Retail price tracking on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], bool | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        first = ArgumentParser(add_help=False)
        first.add_argument("store", help="root folder of the tables")
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[first, *shared], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    start = add(init).add_mutually_exclusive_group()
    start.add_argument(
        "--copy", metavar="FOLDER", help="copy the tables of a data folder or store"
    )
    start.add_argument(
        "--link", metavar="FOLDER", help="start from those tables where they lie"
    )
    command = add(load_feeds, landed, alerting, shops)
    command.add_argument("--source", action="append", help="load only these sources")
    command.add_argument(
        "--responses",
        action="store_true",
        help="the input is raw files under batch_id=*/source=*/feed_format=*",
    )
    add(load_catalogs, alerting, shops).add_argument("folder")
    add(load_records, landed, alerting)
    rule = add(upsert_products, landed).add_mutually_exclusive_group()
    rule.add_argument("--rule", choices=UPSERT_RULES, default="shallow")
    rule.add_argument(
        "--log-changes",
        action="store_true",
        help="use the shallow rule and log every changed value",
    )
    add(add_prices, landed).add_argument(
        "--correct", action="store_true", help="overwrite stored price and stock"
    )
    add(apply_requests, landed)
    command = add(patch_attributes)
    command.add_argument("patch", type=json.loads)
    command.add_argument(
        "condition", help="SQL over the columns of products and category"
    )
    add(detect_alerts, alerting)
    add(check)
    add(close_history).add_argument("--open-days", type=int, default=closing.OPEN_DAYS)
    add(archive_history).add_argument("before", type=datetime.fromisoformat)
    add(compact).add_argument("table")
    wanted = add(look_up, result).add_mutually_exclusive_group(required=True)
    wanted.add_argument("--sku", nargs="+")
    wanted.add_argument("--id", nargs="+", type=int)
    add(brand_coverage, result).add_argument("brands", nargs="+")
    add(refresh_rollup)
    add(notify).add_argument(
        "--quiet-hours", type=float, default=COOLDOWN_PERIOD / timedelta(hours=1)
    )
    add(migrate).add_argument("output", help="root folder of the migrated tables")
    command = add(stream, landed, alerting)
    command.add_argument("job", choices=_build_stream_jobs(DEFAULT_THRESHOLDS))
    command.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when the folder is drained',
    )
    add(publish_reports, published, dated)
    add(refresh_dashboard, published, dated, filtered)
    command = add(refresh_panels, published, filtered)
    command.add_argument(
        "--product", default="", help="name of the product in the trend chart"
    )
    command.add_argument(
        "--search", default="", help="regular expression for the product explorer"
    )
    add(compare_articles, published)
    add(export_db, database)
    add(import_db, database)
    command = add(sql, result)
    command.add_argument("statement")
    command.add_argument(
        "--values",
        type=json.loads,
        help="JSON object for :name markers, or array for ? markers",
    )
    command = add(query, result)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help='JSON such as {"as_of": "2024-04-07"}',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftide").setLevel(logging.INFO)
    try:
        with scratch_scope():
            found_errors = args.run(build_session(), args)
    except FileNotFoundError as missing:
        log.error("%s", missing)
        return 1
    return 1 if found_errors else 0
