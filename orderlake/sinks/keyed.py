"""Tables with one row per key, where upsert and lookup costs scale with the affected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.operators.totals import net_totals
from orderlake.sinks.tables import Step, Table, Transform


class KeyedTable(Table):
    """A merge-on-read table: upserts append rows, and reads merge them with existing rows.

    ``combine`` reduces rows of the table's schema to one per key. Its result must not depend on
    how the input is batched; latest-row, minimum and sum aggregations all qualify. Rows known to
    have unique keys may be appended directly. Files are sorted by the schema's first column, so
    filters on that column skip non-matching Parquet pages.
    """

    max_writes = 12

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, combine: Transform
    ):
        super().__init__(spark, path, schema, cluster_by=schema.names[:1])
        self.combine = combine

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_keys(lambda rows: rows, version)

    def read_keys(self, key_filter: Transform, version: int | None = None) -> DataFrame:
        """Read the rows for the keys selected by ``key_filter``, which is applied before merging."""
        version = self.version() if version is None else version
        folders = self.folders(version)
        rows = super().read(version)
        filtered = key_filter(rows) if folders else rows
        return self.combine(filtered) if len(folders) > 1 else filtered

    def upsert(self, rows: DataFrame, step: Step | None = None) -> None:
        self.append(self.combine(rows), step)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).repartitionByRange(*self.cluster_by)


def build_totals_table(
    spark: SparkSession, path: str, schema: StructType, measures: Sequence[str]
) -> KeyedTable:
    """Build a table whose upserts add to ``measures``, dropping keys where all net to zero."""
    return KeyedTable(spark, path, schema, lambda rows: net_totals(rows, measures))
