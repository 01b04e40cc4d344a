"""Storage layout of the staging, curated and mart tables."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import LANES, STAGED_ORDER_SCHEMA
from orderlake.sinks.tables import Table, quoted
from orderlake.sinks.versions import VersionLog
from orderlake.warehouse.merge import Lanes

STAGING_TABLES = ("raw_orders_batch", "raw_orders_streaming", "raw_orders_uploads")
CURATED_TABLES = (
    "orders_enriched",
    "daily_sales_by_region",
    "top_products_by_revenue",
    "customer_lifetime_value",
)
MART_TABLES = ("fact_orders", "dim_customer", "dim_product", "agg_daily_sales")


def staging_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, STAGED_ORDER_SCHEMA)


def upload_staging_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        STAGED_ORDER_SCHEMA,
        "order_date",
        cluster_by=("region", "order_status"),
    )


class Staging(NamedTuple):
    """One staging table per ingestion lane, all with the same schema."""

    batch: Table
    streaming: Table
    uploads: Table

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> Self:
        return cls(
            staging_table(spark, f"{base_path}/batch"),
            staging_table(spark, f"{base_path}/streaming"),
            upload_staging_table(spark, f"{base_path}/uploads"),
        )

    def read(self) -> Lanes:
        return {lane: table.read() for lane, table in zip(LANES, self, strict=True)}

    def register(self, database: str = "staging") -> None:
        """Register a catalog view over the latest committed snapshot of each table."""
        for name, table in zip(STAGING_TABLES, self, strict=True):
            _create_view(database, name, table)


class Warehouse:
    """The curated and mart tables.

    A refresh writes them one by one and then publishes a release that pins a version of each.
    Readers go through a release, so they never see a mix of tables from different refreshes.
    """

    def __init__(self, spark: SparkSession, curated: str, marts: str):
        layer_paths = {
            **dict.fromkeys(CURATED_TABLES, curated),
            **dict.fromkeys(MART_TABLES, marts),
        }
        self.tables = {
            name: Table(spark, f"{path}/{name}") for name, path in layer_paths.items()
        }
        self._releases = VersionLog(spark, f"{curated}/releases")

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> Self:
        return cls(spark, f"{base_path}/curated", f"{base_path}/marts")

    def publish(self, versions: Mapping[str, int]) -> int:
        """Publish the given table versions as a single release."""
        ordered_versions = {
            name: versions[name] for name in self.tables if name in versions
        }
        return self._releases.publish(lambda _: ordered_versions)

    def read(self, release: int) -> dict[str, DataFrame]:
        """Read the tables in a release, keyed by table name."""
        versions = self._releases.read(release)
        return {
            name: self.tables[name].read(version) for name, version in versions.items()
        }

    def latest(self, *names: str) -> dict[str, DataFrame]:
        """Read the latest release that contains the given tables (all tables by default)."""
        release = self._last_release_with(names or self.tables, self._releases.latest())
        if not release:
            raise FileNotFoundError(
                f"no refresh has published {', '.join(names or self.tables)}"
            )
        return self.read(release)

    def register(
        self, release: int, curated: str = "curated", marts: str = "marts"
    ) -> None:
        """Register a release as catalog views for SQL and BI tools, creating missing databases."""
        for name, version in self._releases.read(release).items():
            database = curated if name in CURATED_TABLES else marts
            _create_view(database, name, self.tables[name], version)

    def unused_folders(self, retention: timedelta) -> list[str]:
        """List unused folders. Readers still need the last full release older than ``retention``."""
        release = self._last_release_with(
            self.tables, self._releases.current_before(retention)
        )
        versions = self._releases.read(release) or {}
        unused = (
            self.tables[name].unused_folders(retention, versions[name])
            for name in versions
        )
        return [folder for folders in unused for folder in folders]

    def _last_release_with(self, names: Iterable[str], max_release: int) -> int:
        releases = range(max_release, 0, -1)
        return next(
            (n for n in releases if set(names).issubset(self._releases.read(n))), 0
        )


class DraftRelease:
    """An unpublished release that pins the versions it wrote, regardless of concurrent writes."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._versions: dict[str, int] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the written version."""
        table = self._warehouse.tables[name]
        self._versions[name] = table.replace(df)
        return table.read(self._versions[name])

    def publish(self) -> int:
        return self._warehouse.publish(self._versions)


def _create_view(
    database: str, name: str, table: Table, version: int | None = None
) -> None:
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {table.as_sql(version)}"
    )
