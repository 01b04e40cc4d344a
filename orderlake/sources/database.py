"""Read the order database through partitioned JDBC queries or from a Parquet export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import SOURCE_ORDER_SCHEMA


class OrderDatabase(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the order table."""


@dataclass(frozen=True)
class ParquetExport:
    """A Parquet export of the order table, read with the table's declared schema."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SOURCE_ORDER_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class JdbcTable:
    """A table read over JDBC. ``properties`` holds credentials and other JDBC options.

    The read uses ``slices`` range partitions on the timestamp column ``slice_by``. Boundaries are
    derived from the database's daily row counts, because orders are skewed toward recent dates.
    To skip that query, or to partition by a column of another type, pass the boundaries in
    ``cuts`` as ascending SQL literals.

    The outer ranges are unbounded and the first includes nulls, so boundaries affect only partition
    sizes, never the result. Each partition is a separate transaction: choose an immutable column.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slice_by: str = "created_at"
    slices: int = 8
    cuts: Sequence[str] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, preserving source types and lowercasing column names."""
        boundaries = self._even_cuts(spark) if self.cuts is None else self.cuts
        df = self._load(
            spark, self.table, self._ranges(boundaries) if boundaries else None
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def _ranges(self, boundaries: Sequence[str]) -> list[str]:
        column = self.slice_by
        inner_predicates = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _even_cuts(self, spark: SparkSession) -> list[str]:
        """Compute balanced partition boundaries, assuming a uniform distribution within each day."""
        date_expr = f"CAST({self.slice_by} AS DATE)"
        count_query = f"(SELECT {date_expr} AS d, COUNT(*) AS n FROM {self.table} GROUP BY {date_expr}) per_day"
        daily_counts = sorted(
            row for row in self._load(spark, count_query).collect() if row[0]
        )
        total_rows = sum(count for _, count in daily_counts)
        boundaries, rows_before = [], 0
        for date, count in daily_counts:
            while (
                position := total_rows * (len(boundaries) + 1) / self.slices
            ) < rows_before + count:
                boundary = datetime.combine(date, time.min) + timedelta(
                    (position - rows_before) / count
                )
                boundaries.append(f"'{boundary.isoformat(' ', 'seconds')}'")
            rows_before += count
        return boundaries

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
