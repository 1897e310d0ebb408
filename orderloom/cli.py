"""Run the shop's jobs from the command line, or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.batch_etl import BatchJob
from orderloom.plans.compaction import compact_zone
from orderloom.plans.crawl import crawl_zone
from orderloom.plans.dashboard import Dashboard
from orderloom.plans.keyed_tables import CustomerTable
from orderloom.plans.publish import publish_orders
from orderloom.plans.sql_export import export_sql, register_temp_views
from orderloom.queries.index import all_queries
from orderloom.schemas import INPUT_TABLES
from orderloom.session import build_session, utc_now
from orderloom.sources.lake import read_lines
from orderloom.sources.presets import default_alarm_rules
from orderloom.sources.streams import (
    read_file_stream,
    read_order_stream,
    write_order_stream,
)
from orderloom.sources.synthetic import synthesize_orders
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.live_metrics import LiveAlarms, LiveRollup
from orderloom.streaming.live_sales import CustomerTotals, HourlySales
from orderloom.streaming.order_job import read_orders, start_order_job
from orderloom.streaming.subscription import subscribe_from_latest, start_subscription

# Each kind of live figures, with the input table whose rows it follows.
LIVE_FIGURES = {
    "hourly-sales": (HourlySales, "order_events"),
    "customer-totals": (CustomerTotals, "order_events"),
    "metric-rollup": (LiveRollup, "metric_points"),
}


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show()


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append made-up orders to a feed folder."""
    orders = synthesize_orders(
        spark, args.count, args.seed, args.as_of or utc_now(), args.first
    )
    orders.write.parquet(args.feed, mode="append")


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price a feed's orders, publish them and update the customer table."""
    sink = partial(
        write_order_stream, sink=args.sink, sink_format=args.format, **dict(args.option)
    )
    events = _read_table(spark, "order_events", args.feed)
    print(publish_orders(events, sink, CustomerTable(spark, args.customers)))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the order stream into the keyed table, the lake, dead letters and reports."""
    if args.latest and (args.format != "parquet" or args.option):
        raise SystemExit(
            "--latest reads a Parquet folder, and takes neither --format nor --option."
        )
    if args.latest:
        deliveries = subscribe_from_latest(spark, args.source, args.checkpoint)
    else:
        deliveries = read_order_stream(
            spark, args.source, args.format, **dict(args.option)
        )
    is_batched = args.format not in ("kafka", "messages") and not args.latest
    start = start_order_job if is_batched else start_subscription
    start(deliveries, args.output, args.checkpoint, args.interval).awaitTermination()


def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read orders, by id or by customer, from the keyed table of the stream job."""
    keys = [("order", key) for key in args.order] + [
        ("customer_orders", c) for c in args.customer
    ]
    requests = spark.createDataFrame(keys, "request_kind string, lookup_key string")
    _write_or_show(read_orders(args.stream_output, requests), args.output)


def batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw JSON files into the processed table, its summaries and run metrics."""
    clock = (lambda: args.now) if args.now else utc_now
    job = BatchJob(spark, args.job_name, args.database, args.raw, args.output, clock)
    if args.rebuild:
        job.run()
    else:
        job.refresh()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored business charts with rows of the order feed."""
    Dashboard(spark, args.output).refresh(_read_table(spark, "order_events", args.feed))


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep sales figures or metric rollups current from a folder of Parquet files."""
    kind, table = LIVE_FIGURES[args.figures]
    rows = read_file_stream(spark, args.source, INPUT_TABLES[table])
    kind(spark, args.output).start(
        rows, args.checkpoint, args.interval
    ).awaitTermination()


def alarms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the list of alarm state changes current from a folder of metric points."""
    rules = (
        _read_table(spark, "alarm_rules", args.rules)
        if args.rules
        else default_alarm_rules(spark)
    )
    points = read_file_stream(spark, args.source, INPUT_TABLES["metric_points"])
    query = LiveAlarms(spark, args.output).start(
        points, rules, args.checkpoint, args.interval
    )
    query.awaitTermination()


def crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discover the fields of a JSON or Parquet zone and register it in the catalog."""
    crawl_zone(spark, args.zone, args.database, args.table, args.format).orderBy(
        1
    ).show(100)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a JSON zone as a few files per day, in a new folder."""
    compact_zone(read_lines(spark, args.zone), args.output).orderBy("folder_day").show(
        100
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the catalog and over stored tables, and save the result as CSV."""
    register_temp_views(
        {name: VersionedTable(spark, path).read() for name, path in args.table}
    )
    for name, zone in args.zone:
        crawl_zone(spark, zone, spark.catalog.currentDatabase(), name)
    if args.customers:
        register_temp_views(
            {"customers": CustomerTable(spark, args.customers).profiles()}
        )
    print(export_sql(spark, args.statement, args.results).folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries over a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    pairs = {
        "action": "append",
        "default": [],
        "type": partial(str.split, sep="=", maxsplit=1),
    }

    def command(run: Callable, *positional: str) -> Callable:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(run.__name__, help=summary, description=summary)
        sub.set_defaults(run=run)
        for name in positional:
            sub.add_argument(name)
        if "checkpoint" in positional:
            sub.add_argument(
                "--interval", help='such as "5 seconds"; without it, catch up and end'
            )
        return sub.add_argument

    def connector(add: Callable, formats: str) -> None:
        add("--format", default="parquet", help=formats)
        add("--option", metavar="NAME=VALUE", **pairs)

    add = command(generate, "feed")
    add("--count", type=int, default=10)
    add("--seed", type=int, default=0)
    add("--first", type=int, default=0, help="the first sequence number")
    add("--as-of", type=datetime.fromisoformat)

    connector(command(publish, "feed", "sink", "customers"), "kafka or a file format")

    add = command(stream, "source", "output", "checkpoint")
    connector(
        add, "kafka, messages (as written by publish) or the file format of deliveries"
    )
    add(
        "--latest",
        action="store_true",
        help="skip the deliveries already in a Parquet folder",
    )

    add = command(read, "stream_output")
    add("--order", action="append", default=[], metavar="ID")
    add("--customer", action="append", default=[], metavar="ID")
    add("--output", help="a new folder for the orders, which are otherwise shown")

    add = command(batch, "raw", "output")
    add("--job-name", default="orders_etl")
    add("--database", default="shop")
    add("--now", type=datetime.fromisoformat, help="a fixed clock for the run")
    add(
        "--rebuild",
        action="store_true",
        help="read all raw files, not only the new ones",
    )

    command(dashboard, "feed", "output")
    command(live, "source", "output", "checkpoint")("figures", choices=LIVE_FIGURES)
    command(alarms, "source", "output", "checkpoint")(
        "--rules", help="a table of alarm rules"
    )
    command(crawl, "zone", "database", "table")(
        "--format", default="json", help="json or parquet"
    )
    command(compact, "zone", "output")

    add = command(sql, "statement", "results")
    add(
        "--table",
        metavar="NAME=FOLDER",
        help="the processed table or a summary",
        **pairs
    )
    add(
        "--zone",
        metavar="NAME=FOLDER",
        help="a JSON zone, which is crawled first",
        **pairs
    )
    add("--customers", metavar="FOLDER", help="the keyed customer table")

    add = command(query, "tables")
    add(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    add("--output", help="a new folder for the result, which is otherwise shown")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.run(build_session(), args)
