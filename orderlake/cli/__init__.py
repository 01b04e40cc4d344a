"""Run the platform's jobs from a shell, a scheduler or spark-submit."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderlake import queries
from orderlake.cli import commands
from orderlake.cli.inputs import (
    add_bucket,
    add_catalog,
    add_database,
    add_lake,
    add_messages,
)
from orderlake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    report = args.job(spark or build_session(), args)
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("orderlake", description=__doc__, fromfile_prefix_chars="@")
    parser.epilog = (
        "@FILE reads arguments from a file, one per line; use it for passwords."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *inputs: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        for add_arguments in inputs:
            add_arguments(own)
        own.add_argument(
            "--output", help="write the whole report to this new Parquet folder"
        )
        own.add_argument("--show", type=int, default=20, help="rows to print otherwise")
        return own

    command(commands.snapshot, add_lake, add_database)
    loading = command(commands.events, add_lake, add_messages)
    loading.add_argument(
        "--every", help="the time between micro-batches, such as '10 seconds'"
    )
    loading.add_argument(
        "--fail-on-invalid", action="store_true", help="stop at a bad message"
    )
    command(commands.uploads, add_lake, add_bucket)
    notifying = command(commands.notified, add_lake, add_bucket)
    notifying.add_argument(
        "notifications", help="the folder that receives them, in Parquet"
    )
    notifying.add_argument("--every", help="the time between micro-batches")
    publishing = command(commands.publish)
    publishing.add_argument("files", help="a JSON-lines file or a folder of them")
    publishing.add_argument(
        "subscription", help="the folder of Parquet messages to add to"
    )
    command(commands.refresh, add_lake, add_catalog).add_argument(
        "--register",
        nargs=3,
        metavar=("STAGING", "CURATED", "MARTS"),
        help="databases for views",
    )
    running = command(
        commands.run, add_lake, add_database, add_messages, add_bucket, add_catalog
    )
    running.add_argument("--refresh-minutes", type=float, default=15)
    running.add_argument("--refreshes", type=int, help="shut down after this many")
    command(commands.merge, add_lake)
    following = command(commands.live, add_lake, add_messages)
    following.add_argument("view", choices=commands.VIEWS)
    following.add_argument("--every", help="the time between micro-batches")
    command(commands.serve, add_lake)
    recovering = command(commands.backfill, add_lake)
    recovering.add_argument("files", help="a JSON-lines file or a folder of them")
    recovering.add_argument("messages", help="the messages that did come, in Parquet")
    command(commands.replay, add_lake)
    command(commands.compact, add_lake)
    command(commands.prune, add_lake).add_argument(
        "--keep-days", type=float, default=30
    )
    erasing = command(commands.erase, add_lake, add_catalog)
    erasing.add_argument("requests", help="the erasure requests, in Parquet")
    command(commands.counts, add_lake)
    command(commands.check, add_lake)
    listing = command(commands.leftovers, add_lake)
    listing.add_argument(
        "--grace-days", type=float, default=7, help="for jobs that still run"
    )
    listing.add_argument("--bucket", help="the folder that holds raw/uploads/")
    command(commands.sql, add_lake).add_argument("statement")
    querying = command(commands.query)
    querying.add_argument(
        "name", choices=queries.discover_queries(), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    return parser
