"""Run the sales analytics jobs and reports."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starlane.jobs import mining
from starlane.jobs.dashboard import (
    export_wide_sales,
    publish_sales_feed,
    publish_segment_feed,
)
from starlane.jobs.incremental import IncrementalStar
from starlane.jobs.merges import (
    CurrentCustomers,
    CurrentFact,
    CurrentOrders,
    MonthlyTrend,
)
from starlane.jobs.refresh import PHASES, RefreshJob
from starlane.jobs.screening import load_files
from starlane.jobs.source_audit import audit_sources
from starlane.jobs.star_build import build_stored_star, star_summary
from starlane.operators.ingest import FILE_RULES
from starlane.plans.scratch import materialize
from starlane.queries.directory import get_all_reports
from starlane.queries.shop import Shop
from starlane.segmentation.model import PRETRAINED_MODEL, SegmentModel
from starlane.session import get_session
from starlane.sources import files
from starlane.sources.csv_files import DEFAULT_MANIFEST, export_csv
from starlane.sources.parquet_files import write_table
from starlane.streaming.feeds import read_landing_stream
from starlane.streaming.item_files import ItemFileLoader
from starlane.streaming.orders import OrderStatusTracker, PaymentMatcher
from starlane.streaming.sales import (
    CategoryRanking,
    DailySalesTracker,
    FactLoader,
    SegmentScorer,
)

MERGE_TARGETS = ("orders", "customers", "fact", "trend", "star")

# Each streaming job, the sources that it streams and the sources that it reads at rest.
STREAMS = {
    "item-files": (ItemFileLoader, ["csv_records"], []),
    "order-status": (OrderStatusTracker, ["order_updates"], []),
    "payments": (PaymentMatcher, ["order_items", "order_payments"], []),
    "fact": (FactLoader, ["order_items"], ["shop_orders", "order_payments"]),
    "daily-sales": (DailySalesTracker, ["shop_orders"], ["order_items"]),
    "top-categories": (CategoryRanking, ["order_items"], ["shop_orders"]),
    "segments": (SegmentScorer, ["order_items"], ["shop_orders"]),
}

Arguments = argparse.Namespace


def _manifest(spark: SparkSession, args: Arguments) -> dict[str, str]:
    named = json.loads(files.read_text(spark, args.manifest)) if args.manifest else {}
    return DEFAULT_MANIFEST | named


def _print_rows(rows: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _output_result(rows: DataFrame, args: Arguments, name: str) -> None:
    if args.out_dir is None:
        _print_rows(rows)
    else:
        write = export_csv if args.format == "csv" else write_table
        write(rows, args.out_dir, name)


def audit(spark: SparkSession, args: Arguments) -> None:
    """Report the sources' sizes and unparsable values, and the statuses and nulls of the orders."""
    found = audit_sources(
        spark, args.source_dir, _manifest(spark, args), check_types=True
    )
    _output_result(materialize(found).orderBy("section", "item"), args, "audit")


def build_star(spark: SparkSession, args: Arguments) -> None:
    """Build the star from the CSV sources and store it in place of the earlier one."""
    manifest = _manifest(spark, args)
    star = build_stored_star(
        spark, args.source_dir, args.model_dir, manifest, args.lenient
    )
    _print_rows(star_summary(star.tables()))


def mine(spark: SparkSession, args: Arguments) -> None:
    """Export top categories, the monthly trend and customer segments from the stored star."""
    mining.mine(
        spark, args.model_dir, args.extract_dir, args.segments, args.seed, args.model
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Audit, build the star and mine it. Repeat with the same run folder to resume."""
    job = RefreshJob(
        spark, args.source_dir, args.model_dir, args.extract_dir, args.run_dir
    )
    job.run(_manifest(spark, args), args.stop_after)
    if args.stop_after == PHASES[-1]:
        _print_rows(job.row_counts())


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the raw records of one source into a typed table and a quarantine."""
    records = Shop(spark, args.data_dir)["csv_records"]
    stored = load_files(records, FILE_RULES[args.source], args.out_dir, args.strict)
    print(
        f"{stored.accepted.count()} records loaded, {stored.quarantine.count()} quarantined"
    )


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the CSV feeds of the dashboard's sales and segment pages."""
    shop = Shop(spark, args.data_dir)
    publish_sales_feed(shop.order_categories, args.extract_dir)
    _print_rows(publish_segment_feed(shop.profiles, args.extract_dir))
    if args.wide:
        dimensions = shop.dim_customer, shop.dim_product, shop.dim_seller
        export_wide_sales(shop["order_items"], shop.sold, *dimensions, args.extract_dir)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of changes or raw files into stored tables, which the first run creates."""
    shop = Shop(spark, args.data_dir)
    delivery = Shop(spark, args.delivery_dir)
    match args.target:
        case "orders":
            orders = CurrentOrders(spark, args.store_dir)
            orders.initialize(shop["shop_orders"])
            orders.merge(delivery["order_updates"])
        case "customers":
            customers = CurrentCustomers(spark, args.store_dir)
            customers.initialize(shop["shop_customers"])
            customers.merge(delivery["customer_updates"])
        case "fact":
            fact = CurrentFact(
                shop["order_items"], shop["order_payments"], args.store_dir
            )
            fact.initialize(shop["shop_orders"])
            fact.merge(delivery["order_updates"])
        case "trend":
            trend = MonthlyTrend(spark, args.store_dir)
            trend.publish(shop.order_sales)
            updates = delivery["order_updates"]
            months = trend.restate(shop["shop_orders"], updates, shop["order_items"])
            _output_result(months.orderBy("purchase_month"), args, "restatement")
        case "star":
            star = IncrementalStar(spark, shop.tables(), f"{args.store_dir}/star")
            star.initialize()
            _output_result(star.load(delivery["csv_records"]), args, "load_summary")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job on the Parquet files in `<landing folder>/<source>`."""
    job, streamed, at_rest = STREAMS[args.job]
    shop = Shop(spark, args.data_dir)
    inputs = [
        read_landing_stream(spark, f"{args.landing_dir}/{name}", name)
        for name in streamed
    ]
    inputs += [shop[name] for name in at_rest]
    if job is CategoryRanking:
        inputs.append(shop.dim_product)
    if job is SegmentScorer:
        inputs.append(
            SegmentModel.load(spark, args.model) if args.model else PRETRAINED_MODEL
        )
    job(spark, f"{args.store_dir}/{args.job}").start(
        *inputs, every=args.every
    ).awaitTermination()


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a named report on typed Parquet sources; print or store its rows."""
    result = get_all_reports()[args.name](spark, args.data_dir)
    _output_result(
        result if args.head is None else result.limit(args.head), args, args.name
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starlane", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named reports.")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}-dir", required=True)
        if "source" in folders:
            options.add_argument(
                "--manifest", help="JSON file that maps sources to file names"
            )
        if run in (audit, merge, report):
            options.add_argument(
                "--out-dir", help="store the report here instead of printing it"
            )
            options.add_argument(
                "--format", choices=("parquet", "csv"), default="parquet"
            )
        return options

    command(audit, "source")
    options = command(build_star, "source", "model")
    options.add_argument(
        "--lenient", action="store_true", help="read malformed values as null"
    )
    options = command(mine, "model", "extract")
    options.add_argument("--segments", type=int, default=3)
    options.add_argument("--seed", type=int, default=42)
    options.add_argument("--model", help="file to store the fitted segment model in")
    options = command(refresh, "source", "model", "extract", "run")
    options.add_argument("--stop-after", choices=PHASES, default=PHASES[-1])
    options = command(ingest, "data", "out")
    options.add_argument("source", choices=FILE_RULES)
    options.add_argument(
        "--strict", action="store_true", help="fail on a malformed value"
    )
    options = command(dashboard, "data", "extract")
    options.add_argument(
        "--wide", action="store_true", help="also export every single sale"
    )
    options = command(merge, "data", "delivery", "store")
    options.add_argument("target", choices=MERGE_TARGETS)
    options = command(stream, "data", "landing", "store")
    options.add_argument("job", choices=STREAMS)
    options.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    options.add_argument(
        "--model", help="segment model to score with, as stored by mine"
    )
    options = command(report, "data")
    options.add_argument("name", choices=get_all_reports(), metavar="name")
    options.add_argument(
        "--head", type=int, help="give only this many rows, as a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv`, or else the command line, names."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_reports().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starlane").setLevel(logging.INFO)
    args.run(get_session(f"starlane {args.command}"), args)
