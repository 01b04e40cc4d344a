"""Reader for a copy of the platform's inputs, stored as one Parquet file or directory each."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlake.functions.times import at_micros, to_epoch_micros
from orderlake.operators.projection import repartition_small_scan
from orderlake.plans.platform import Platform
from orderlake.schema import (
    BATCH,
    BUCKET_OBJECT_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    EVENT_FILE_SCHEMA,
    LANES,
    MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    STAGED_ORDER_SCHEMA,
    STREAMING,
    UPLOAD,
)
from orderlake.sources.bucket import ObjectLog
from orderlake.sources.database import ParquetExport
from orderlake.sources.event_files import split_lines
from orderlake.sources.subscription import read_event_stream, stream_parquet
from orderlake.storage import Location
from orderlake.warehouse.layers import Staging
from orderlake.warehouse.merge import Lanes, merge_lanes, union_sources

STAGED_TABLES = {
    BATCH: "staged_batch",
    STREAMING: "staged_streaming",
    UPLOAD: "staged_uploads",
}


@dataclass(frozen=True)
class DataFolder:
    """A directory of raw inputs awaiting ingestion, three staging tables and the product catalog.

    The directory may also be the root of a running platform. It then has no raw inputs, but still
    supports audits, reports and models that need only the staging tables and the released catalog.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def database(self) -> ParquetExport:
        return ParquetExport(self.path("db_orders"))

    def extract(self) -> DataFrame:
        return self.database().read(self.spark)

    def messages(self) -> DataFrame:
        return repartition_small_scan(self._read("order_messages", MESSAGE_SCHEMA))

    def message_stream(self) -> DataFrame:
        return read_event_stream(
            self.spark, "parquet", {"path": self.path("order_messages")}
        )

    def event_lines(self) -> DataFrame:
        return split_lines(self._read("event_files", EVENT_FILE_SCHEMA))

    def bucket(self) -> ObjectLog:
        return ObjectLog(self.path("bucket_objects"))

    def objects(self) -> DataFrame:
        return self._read("bucket_objects", BUCKET_OBJECT_SCHEMA)

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests", ERASURE_REQUEST_SCHEMA)

    def raw_items(self) -> DataFrame:
        """Return all raw messages and files as ``(store, item, content)``, with redeliveries."""
        stores = {
            "order_messages": (MESSAGE_SCHEMA, "message_id", "payload"),
            "event_files": (EVENT_FILE_SCHEMA, "file_name", "content"),
            "bucket_objects": (BUCKET_OBJECT_SCHEMA, "object_id", "content"),
        }
        items = (
            self._read(store, schema).selectExpr(
                f"'{store}' AS store",
                f"string({id_col}) AS item",
                f"binary({content_col}) AS content",
            )
            for store, (schema, id_col, content_col) in stores.items()
        )
        return repartition_small_scan(union_sources(*items))

    def catalog(self) -> DataFrame:
        if self._is_platform():
            return Platform(self.spark, self.folder).warehouse.latest("dim_product")[
                "dim_product"
            ]
        return self._read("product_catalog", PRODUCT_SCHEMA)

    def lanes(self, *lanes: str) -> Lanes:
        """Read the staging tables of the given lanes, or of all lanes by default."""
        if self._is_platform():
            staged_by_lane = Platform(self.spark, self.folder).staging.read()
            return {lane: staged_by_lane[lane] for lane in lanes or LANES}
        return {
            lane: self._read(STAGED_TABLES[lane], STAGED_ORDER_SCHEMA)
            for lane in lanes or LANES
        }

    def staged(self, *lanes: str) -> DataFrame:
        return union_sources(*self.lanes(*lanes).values())

    def staged_between(self, cutoffs: Sequence[datetime]) -> Iterator[DataFrame]:
        """Yield staged rows in batches, split on ``ingested_at`` at the ascending ``cutoffs``."""
        remaining = self.staged()
        for cutoff in cutoffs:
            is_before_cutoff = col("ingested_at") < at_micros(to_epoch_micros(cutoff))
            yield remaining.filter(is_before_cutoff)
            remaining = remaining.filter(~is_before_cutoff)
        yield remaining

    def staged_stream(self, *lanes: str) -> DataFrame:
        paths = (self.path(STAGED_TABLES[lane]) for lane in lanes or LANES)
        return union_sources(
            *(stream_parquet(self.spark, path, STAGED_ORDER_SCHEMA) for path in paths)
        )

    def orders(self) -> DataFrame:
        """Merge the staging tables into one row per order."""
        return merge_lanes(self.lanes())

    def seed(self, staging: Staging) -> Staging:
        """Seed new staging tables with this directory's staged rows, without copying the data."""
        for table, name in zip(staging, STAGED_TABLES.values(), strict=True):
            table.adopt(self.path(name))
        return staging

    def _is_platform(self) -> bool:
        return Location(self.spark, f"{self.folder}/staging").exists()

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
