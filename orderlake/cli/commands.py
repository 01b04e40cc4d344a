"""One function per command. Each runs a job and returns its report."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake import queries
from orderlake.audits.marts import run_release_checks
from orderlake.cli import inputs
from orderlake.lanes.uploads import is_accepted
from orderlake.plans.erasure import erase_customers
from orderlake.plans.events import publish_event_files
from orderlake.plans.increments import ChangeFeed, RestatedSales, merge_increment
from orderlake.plans.platform import Schedule, Platform, Sources
from orderlake.plans.recovery import backfill_missing_events, replay_rejected_events
from orderlake.plans.refresh import control_totals, refresh_warehouse
from orderlake.plans.snapshot import ingest_snapshot
from orderlake.plans.upkeep import compact_partitions, prune_superseded
from orderlake.schema import ERASURE_REQUEST_SCHEMA, MESSAGE_SCHEMA, NOTIFICATION_SCHEMA
from orderlake.session import checkpoint_to_storage
from orderlake.sources.bucket import FolderBucket
from orderlake.sources.event_files import read_lines
from orderlake.sources.subscription import stream_parquet
from orderlake.streaming.messages import CurrentOrders, DistinctEvents, RejectRate
from orderlake.streaming.placements import CategoryDemand, CustomerSessions
from orderlake.streaming.sales import SalesTotals
from orderlake.streaming.shipping import ShippingBreaches
from orderlake.warehouse.catalog import run_sql
from orderlake.warehouse.incremental import build_merged_orders_table
from orderlake.warehouse.merge import source_row_counts

_MESSAGE_VIEWS = {
    "current_orders": CurrentOrders,
    "distinct_events": DistinctEvents,
    "reject_rate": RejectRate,
}
_EVENT_VIEWS = {
    "customer_sessions": CustomerSessions,
    "shipping_breaches": ShippingBreaches,
}
VIEWS = [*_MESSAGE_VIEWS, *_EVENT_VIEWS, "category_demand", "daily_sales"]


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite batch staging with a snapshot of the order database."""
    staging = inputs.create_platform(spark, args).staging
    return source_row_counts(
        {"batch": ingest_snapshot(inputs.database(args), staging.batch)}
    )


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest pending order events, or run continuously with --every."""
    platform = inputs.create_platform(spark, args)
    stream = platform.start_events(
        inputs.messages(spark, args), args.every, args.fail_on_invalid
    )
    stream.awaitTermination()
    tables = {
        "streaming": platform.staging.streaming,
        "dead_letters": platform.dead_letters,
    }
    return source_row_counts({name: table.read() for name, table in tables.items()})


def uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new CSV files and report the result for each, rejected files first."""
    validation_results = (
        inputs.create_platform(spark, args).upload_lane(inputs.bucket(args)).ingest()
    )
    return validation_results.orderBy(is_accepted(), "object_name")


def notified(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the CSV files referenced by notifications, without listing the bucket."""
    lane = inputs.create_platform(spark, args).upload_lane(inputs.bucket(args))
    notifications = stream_parquet(spark, args.notifications, NOTIFICATION_SCHEMA)
    lane.start(notifications, args.every).awaitTermination()
    return lane.outcomes()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the valid lines of JSON-lines files as messages, and report the skipped lines."""
    result = publish_event_files(read_lines(spark, args.files), args.subscription)
    print(f"published {result.published_count()} messages")
    return result.skipped()


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the curated and mart tables, and report their control totals."""
    platform = inputs.create_platform(spark, args)
    catalog = inputs.catalog(spark, args)
    release = refresh_warehouse(platform.staging.read(), catalog, platform.warehouse)
    if args.register:
        platform.staging.register(args.register[0])
        platform.warehouse.register(release, *args.register[1:])
    return control_totals(platform.warehouse.read(release))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all ingestion lanes and refresh the warehouse on a schedule."""
    platform = inputs.create_platform(spark, args)
    sources = Sources(
        inputs.database(args), inputs.messages(spark, args), inputs.bucket(args)
    )
    schedule = Schedule(
        refresh_every=timedelta(minutes=args.refresh_minutes), refreshes=args.refreshes
    )
    for release in platform.run(sources, lambda: inputs.catalog(spark, args), schedule):
        print(f"published release {release}", flush=True)
    return control_totals(platform.warehouse.latest())


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert newly staged rows into merged orders and daily sales, and report the restatements."""
    folder = f"{args.lake}/incremental"
    orders = build_merged_orders_table(spark, f"{folder}/orders_enriched")
    sales = RestatedSales(spark, folder)
    feed = ChangeFeed(spark, f"{folder}/changes")
    merge_increment(inputs.create_platform(spark, args).staging, orders, [feed, sales])
    return sales.log.read().orderBy("increment", ascending=False)


def live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a live view once, or continuously with --every."""
    platform = inputs.create_platform(spark, args)
    folder = f"{args.lake}/live/{args.view}"
    if args.view in _MESSAGE_VIEWS:
        view = _MESSAGE_VIEWS[args.view](spark, folder)
        view.start(inputs.messages(spark, args), args.every).awaitTermination()
        return view.read()
    tables = [platform.staging.streaming]
    if args.view in _EVENT_VIEWS:
        view = _EVENT_VIEWS[args.view](spark, folder)
    elif args.view == "category_demand":
        view = CategoryDemand(
            platform.warehouse.latest("dim_product")["dim_product"], folder
        )
    else:
        view = SalesTotals(spark, folder)
        tables = platform.staging
    view.follow(tables, args.every).awaitTermination()
    return view.read()


def serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the serving table from already staged events."""
    platform = Platform(spark, args.lake, with_serving=True)
    platform.serving.backfill(platform.staging.streaming.read())
    return platform.serving.read()


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage events from exported files that the subscription never delivered."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)
    staging = inputs.create_platform(spark, args).staging.streaming
    return backfill_missing_events(read_lines(spark, args.files), messages, staging)


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay dead letters into staging if their only error is status casing or padding."""
    platform = inputs.create_platform(spark, args)
    tables = (
        platform.dead_letters,
        platform.staging.streaming,
        platform.replayed_events,
    )
    return replay_rejected_events(*tables)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the upload staging table."""
    compact_partitions(inputs.create_platform(spark, args).staging.uploads)
    return counts(spark, args)


def prune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete old, superseded staging rows that can no longer affect the merge."""
    return prune_superseded(
        inputs.create_platform(spark, args).staging, timedelta(days=args.keep_days)
    )


def erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete orders of customers who requested erasure from staging, serving and the warehouse."""
    platform = Platform(spark, args.lake, with_serving=True)
    if not platform.serving.table.version():
        platform.serving = None
    requests = spark.read.schema(ERASURE_REQUEST_SCHEMA).parquet(args.requests)
    release = erase_customers(requests, inputs.catalog(spark, args), platform)
    return control_totals(platform.warehouse.read(release))


def counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows of each staging table."""
    tables = inputs.create_platform(spark, args).staging._asdict()
    return source_row_counts({name: table.read() for name, table in tables.items()})


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run data quality checks on the latest warehouse release, and exit non-zero if any fail."""
    results = checkpoint_to_storage(
        run_release_checks(inputs.create_platform(spark, args).warehouse.latest())
    )
    if failed := results.filter("failing_keys > 0").collect():
        raise SystemExit(
            "\n".join("{} fails {} on {} keys".format(*row) for row in failed)
        )
    return results


def leftovers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List superseded table folders and rejected uploads that a retention job may delete."""
    bucket = FolderBucket(args.bucket) if args.bucket else None
    return inputs.create_platform(spark, args).leftovers(
        timedelta(days=args.grace_days), bucket
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the staging tables and the latest warehouse release."""
    platform = inputs.create_platform(spark, args)
    return run_sql(args.statement, platform.staging, platform.warehouse)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job or report on a data folder or a lake, without changing it."""
    return queries.discover_queries()[args.name](spark, args.data)
