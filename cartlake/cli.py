"""Jobs for a lakehouse of grocery order events."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.dataset import load
from cartlake.functions.numbers import AVERAGE_PRICE
from cartlake.operators.cleaning import INGESTION_ORDER
from cartlake.operators.messages import preview_messages
from cartlake.plans import inspection, rebuild
from cartlake.plans.compaction import CompactedBronze
from cartlake.plans.erasure import erase_customers
from cartlake.plans.export import export_tables
from cartlake.plans.history import CustomerHistory
from cartlake.plans.incremental import IncrementalProductMetrics, IncrementalSilver
from cartlake.plans.lake import Lake
from cartlake.plans.medallion import run_medallion
from cartlake.plans.publish import publish_exports
from cartlake.plans.star import SalesStarSchema
from cartlake.registry import discover_queries
from cartlake.schema import MESSAGE_POSITION
from cartlake.session import FORMAT_SETTINGS, build_session
from cartlake.sources.inbox import read_inbox
from cartlake.sources.tables import (
    DEFAULT_FORMAT,
    MissingInputError,
    table_overwrite,
    read_table,
)
from cartlake.sources.topic import open_topic
from cartlake.streaming import gold as live
from cartlake.streaming.bronze import DeadLetterRouter, bronze_ingest
from cartlake.streaming.consistency import check_live_gold
from cartlake.streaming.monitors import LateMessageLog, QualityMonitor, VolumeAlerts
from cartlake.streaming.orders import InboxJoin, OrderSessionizer
from cartlake.streaming.runtime import AVAILABLE_NOW_TRIGGER, DEFAULT_TRIGGER, Trigger
from cartlake.streaming.silver import LiveSilver
from cartlake.streaming.sketches import DailyReach, HeavyHitters

MAX_DISPLAY_ROWS = 25

TOPIC_STREAMS = {
    "dead-letters": DeadLetterRouter,
    "quality": QualityMonitor,
    "volume-alerts": VolumeAlerts,
    "late-messages": LateMessageLog,
    "daily-reach": DailyReach,
    "heavy-hitters": HeavyHitters,
    "orders": OrderSessionizer,
}
LIVE_TABLES = {
    "hourly": live.LiveHourlyMetrics,
    "customers": live.LiveCustomerMetrics,
    "products": live.LiveProductMetrics,
    "velocity": live.LiveProductVelocity,
    "trending": live.LiveTrendingProducts,
}

# Every argument is declared once, so that it means the same in each command that takes it.
_ARGUMENTS = {
    "orders": {"help": "the order export: a headered CSV file, or a folder of them"},
    "lines": {
        "help": "the order-line export: a headered CSV file, or a folder of them"
    },
    "topic": {"help": "kafka://host:port/name, or a folder that stands in for a topic"},
    "inbox": {
        "help": "the folder that holds the drop folders orders/ and order_lines/"
    },
    "bronze": {"help": "the bronze table"},
    "silver": {"help": "the silver table"},
    "gold": {"help": "the folder of the gold tables"},
    "lake": {"help": "the root folder of all tables"},
    "target": {"help": "where the job keeps its output"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "data_dir": {"help": "a folder with the input tables as NAME.parquet"},
    "requests": {"help": "a table with the user_id of every customer to erase"},
    "live_silver": {"help": "the folder in which `live` keeps silver"},
    "live_gold": {"help": "the folder in which `live` keeps the gold tables"},
    "job": {"choices": TOPIC_STREAMS},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--format": {
        "dest": "table_format",
        "default": DEFAULT_FORMAT,
        "help": "the tables' format, such as delta",
    },
    "--topic": {
        "help": "use this topic, kafka://host:port/name or a folder, instead of the lake's own"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "show the customer table as of this date",
    },
    "--from-exports": {
        "action": "store_true",
        "help": "the lake is kept by `run`, where the lowest copy wins",
    },
    "--limit": {"type": int, "help": "send only this many events"},
    "--count": {"type": int, "default": 10, "help": "how many messages to show"},
    "--price": {
        "type": float,
        "default": AVERAGE_PRICE,
        "help": "the average price of a product",
    },
    "--quarantine": {"help": "also store the dropped rows, here"},
    "--many-files": {
        "action": "store_true",
        "help": "write in parallel instead of one file per table",
    },
    "--output": {"help": "store the result here instead of showing it"},
    "--once": {"action": "store_true", "help": "stop after what has arrived so far"},
    "--every": {
        "default": DEFAULT_TRIGGER["processingTime"],
        "help": "the time between batches",
    },
    "--max-per-batch": {
        "type": int,
        "help": "the most messages (Kafka) or files (folder) in a batch",
    },
    "--positions": {
        "action": "store_true",
        "help": "keep each message's partition and offset",
    },
    "--tables": {"nargs": "*", "choices": LIVE_TABLES, "default": list(LIVE_TABLES)},
    "--catalog": {
        "nargs": 2,
        "metavar": ("PRODUCTS", "DEPARTMENTS"),
        "help": "also keep department sales",
    },
    "--from-bronze": {"help": "a bronze table to merge"},
    "--from-topic": {"help": "a topic to merge, after bronze"},
}
_STREAM_OPTIONS = ("--once", "--every", "--max-per-batch")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _open_lake(args: Namespace) -> Lake:
    return Lake(args.lake, args.table_format)


def _trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if args.once else {"processingTime": args.every}


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.topic, args.max_per_batch).stream(spark)


@_command("run", "orders", "lines", "lake", "--topic", "--many-files", "--format")
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take the exports through topic, bronze, silver, gold and quality to CSV reports."""
    return run_medallion(
        spark,
        args.orders,
        args.lines,
        _open_lake(args),
        args.topic,
        not args.many_files,
    )


@_command("publish", "orders", "lines", "topic", "--limit")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Join the exports and send one message per cart line."""
    publish_exports(spark, args.orders, args.lines, open_topic(args.topic), args.limit)


@_command("peek", "topic", "--count")
def _peek(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the topic's first messages."""
    return preview_messages(open_topic(args.topic).read(spark), args.count)


@_command(
    "bronze",
    "topic",
    "bronze",
    "checkpoint",
    "--positions",
    "--format",
    *_STREAM_OPTIONS,
)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into bronze."""
    lineage = MESSAGE_POSITION if args.positions else ()
    messages = _read_topic_stream(spark, args)
    trigger = _trigger(args)
    bronze_ingest(
        messages, args.bronze, args.checkpoint, trigger, lineage, args.table_format
    ).awaitTermination()


@_command("silver", "bronze", "silver", "--quarantine", "--format")
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze."""
    rebuild.rebuild_silver(
        spark, args.bronze, args.silver, args.quarantine, args.table_format
    )


@_command("gold", "silver", "gold", "--format")
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the product, customer and hourly tables from silver."""
    rebuild.rebuild_gold(spark, args.silver, args.gold, args.table_format)


@_command("quality", "bronze", "silver", "target", "--format")
def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare bronze with silver and store the quality metrics."""
    return rebuild.rebuild_quality(
        spark, args.bronze, args.silver, args.target, args.table_format
    )


@_command("export", "lake", "target", "--many-files", "--format")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the gold and quality tables as CSV."""
    return export_tables(
        spark, _open_lake(args), args.target, single_file=not args.many_files
    )


@_command("validate", "lake", "--format")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check that every layer loads, and show its size, schema and some rows."""
    inspection.validate_layers(spark, _open_lake(args)).show(
        truncate=False, vertical=True
    )


@_command("dashboard", "lake", "--price", "--output", "--format")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show or store the data of every dashboard panel."""
    for name, panel in inspection.dashboard_panels(
        spark, _open_lake(args), price=args.price
    ).items():
        if args.output:
            table_overwrite(panel, f"{args.output}/{name}", args.table_format)
        else:
            print(name)
            panel.show(MAX_DISPLAY_ROWS, truncate=False)


@_command("history", "bronze", "target", "--format")
def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert each ingestion day's quality figures into a history table."""
    history = rebuild.update_quality_history(
        spark, args.bronze, args.target, args.table_format
    )
    return history.orderBy("ingestion_date", ascending=False)


@_command("compact", "bronze", "target", "--format")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge bronze's new small files into a table with a few large files per day."""
    CompactedBronze(spark, args.target).compact(
        rebuild.read_bronze(spark, args.bronze, args.table_format)
    )


@_command("merge-silver", "target", "--from-bronze", "--from-topic", "--format")
def _merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Insert the events that an incremental silver table has not seen yet."""
    silver = IncrementalSilver(spark, args.target)
    if args.from_bronze:
        silver.merge_bronze(
            rebuild.read_bronze(spark, args.from_bronze, args.table_format)
        )
    if args.from_topic:
        silver.merge_messages(open_topic(args.from_topic).read(spark))


@_command("refresh-products", "bronze", "target", "--format")
def _refresh_products(spark: SparkSession, args: Namespace) -> None:
    """Apply the new and changed months of bronze to an incremental product table."""
    bronze = rebuild.read_bronze(spark, args.bronze, args.table_format)
    IncrementalProductMetrics(spark, args.target).refresh(bronze)


@_command("customer-history", "target", "--from-bronze", "--as-of", "--format")
def _customer_history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Load bronze into the daily versions of the customer table, or show that table as of a date."""
    history = CustomerHistory(spark, args.target)
    if args.from_bronze:
        history.load(rebuild.read_bronze(spark, args.from_bronze, args.table_format))
    return history.as_of(args.as_of) if args.as_of else None


@_command("star", "silver", "data_dir", "target", "--format")
def _star(spark: SparkSession, args: Namespace) -> None:
    """Load silver and a data folder's catalog into a fact table with three dimensions."""
    catalog = (
        load(spark, args.data_dir, name)
        for name in ("products", "aisles", "departments")
    )
    SalesStarSchema(spark, args.target).load(
        read_table(spark, args.silver, args.table_format), *catalog
    )


@_command("erase", "lake", "requests", "--from-exports")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the requesting customers from bronze, silver and gold. Stop the lake's streams first."""
    arrival_order = () if args.from_exports else INGESTION_ORDER
    erase_customers(
        spark, Lake(args.lake), read_table(spark, args.requests), arrival_order
    )


@_command("check-live", "live_silver", "live_gold")
def _check_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows in which the live gold tables differ from a rebuild from live silver."""
    return check_live_gold(spark, args.live_silver, args.live_gold)


@_command("live", "topic", "target", "--tables", "--catalog", *_STREAM_OPTIONS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep silver and gold tables current straight from the topic."""
    downstream_tables = [LIVE_TABLES[name](spark, args.target) for name in args.tables]
    if args.catalog:
        products, departments = (read_table(spark, path) for path in args.catalog)
        downstream_tables.append(
            live.LiveDepartmentSales(spark, args.target, products, departments)
        )
    LiveSilver(spark, args.target, downstream_tables).start(
        _read_topic_stream(spark, args), _trigger(args)
    ).awaitTermination()


@_command("watch", "job", "topic", "target", *_STREAM_OPTIONS)
def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the streams that watch the topic."""
    job = TOPIC_STREAMS[args.job](spark, args.target)
    job.start(_read_topic_stream(spark, args), _trigger(args)).awaitTermination()
    return job.read()


@_command("inbox", "inbox", "target", "--once", "--every")
def _inbox(spark: SparkSession, args: Namespace) -> None:
    """Join order and order-line files as they land in the drop folders."""
    files = read_inbox(spark, args.inbox, streaming=True)
    InboxJoin(spark, args.target).start(files, _trigger(args)).awaitTermination()


@_command("query", "query", "data_dir", "--output", "--format")
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a report, audit or model on a data folder."""
    result = discover_queries()[args.query](spark, args.data_dir)
    return (
        table_overwrite(result, args.output, args.table_format)
        if args.output
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    settings = FORMAT_SETTINGS.get(getattr(args, "table_format", DEFAULT_FORMAT))
    spark = SparkSession.getActiveSession() or build_session(
        f"cartlake {args.command}", settings
    )
    try:
        result = args.run(spark, args)
    except (MissingInputError, FileExistsError) as error:
        print(f"cartlake {args.command}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
