"""Shared CLI arguments and the factories that build job inputs from them."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.platform import Platform
from orderlake.schema import PRODUCT_SCHEMA
from orderlake.sources.bucket import Bucket, FolderBucket, ObjectLog
from orderlake.sources.database import JdbcTable, OrderDatabase, ParquetExport
from orderlake.sources.subscription import read_event_stream


def add_lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder for all of the platform's tables"
    )
    parser.set_defaults(serving=False)


def create_platform(spark: SparkSession, args: Namespace) -> Platform:
    return Platform(spark, args.lake, args.serving)


def add_database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", required=True, help="a JDBC URL or a Parquet export"
    )
    parser.add_argument("--table", default="orders")
    parser.add_argument(
        "--slices", type=int, default=8, help="parallel database connections"
    )
    _add_key_value_option(parser, "--jdbc", "a JDBC property, such as user or password")


def database(args: Namespace) -> OrderDatabase:
    if args.database.startswith("jdbc:"):
        return JdbcTable(args.database, args.table, dict(args.jdbc), slices=args.slices)
    return ParquetExport(args.database)


def add_messages(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", choices=["kafka", "parquet", "text"], default="parquet"
    )
    _add_key_value_option(
        parser, "--option", "an option of the source, such as path or subscribe"
    )
    parser.add_argument(
        "--serving", action="store_true", help="also keep the serving table"
    )


def messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_event_stream(spark, args.source, dict(args.option))


def add_bucket(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--bucket", help="the folder that holds raw/uploads/")
    group.add_argument("--object-log", help="the bucket's writes as Parquet rows")


def bucket(args: Namespace) -> Bucket:
    return FolderBucket(args.bucket) if args.bucket else ObjectLog(args.object_log)


def add_catalog(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", required=True, help="the product catalog in Parquet"
    )


def catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).parquet(args.catalog)


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> list[str]:
        if "=" not in text:
            raise ArgumentTypeError("expected KEY=VALUE")
        return text.split("=", 1)

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )
