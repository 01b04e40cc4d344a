"""Materialized views of order placements. Duplicate staged records are counted once."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, window

from orderlake.functions.rules import is_non_empty, is_placement
from orderlake.functions.times import MINUTE, elapsed_micros, period_index, add_micros
from orderlake.operators.joins import null_safe_join, filter_by_keys
from orderlake.operators.totals import negate_measures
from orderlake.schema import (
    AMOUNT,
    TIMESTAMP,
    LONG,
    RECORD_COLUMNS,
    STAGED_ORDER_SCHEMA,
    STRING,
    nullable_schema,
)
from orderlake.sinks.keyed import build_totals_table
from orderlake.sinks.tables import Step, Table
from orderlake.streaming.batches import LiveView
from orderlake.warehouse.star import with_product_attributes

_MEASURE_FIELDS = {"placements": LONG, "units": LONG, "amount": AMOUNT}
_SEEN_PLACEMENT_SCHEMA = nullable_schema(
    **{name: STAGED_ORDER_SCHEMA[name].dataType for name in RECORD_COLUMNS}
)
_DEMAND_SCHEMA = nullable_schema(
    window_start=TIMESTAMP, category=STRING, **_MEASURE_FIELDS
)
_SESSION_SCHEMA = nullable_schema(
    customer_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    **_MEASURE_FIELDS,
)


class _PlacementView(LiveView):
    """Base view that deduplicates placements against the ``seen`` table before aggregating them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.seen = Table(
            spark, f"{folder}/seen", _SEEN_PLACEMENT_SCHEMA, cluster_by=["order_date"]
        )

    def update(self, batch: DataFrame, step: Step) -> None:
        placements = batch.filter(is_placement()).select(*RECORD_COLUMNS).distinct()
        if self.seen.version():
            # Duplicates share an order date, so scan only the files that cover the batch's dates.
            seen_placements = filter_by_keys(self.seen.read(), placements, "order_date")
            placements = null_safe_join(
                placements, seen_placements, RECORD_COLUMNS, "anti"
            )
        self.seen.append(placements, step)
        new_placements = self.seen.rows_of(step).selectExpr(
            "*", "1L AS placements", "quantity AS units", "order_total AS amount"
        )
        self._add(new_placements, step)

    @abstractmethod
    def _add(self, placements: DataFrame, step: Step) -> None:
        """Add new, deduplicated placements to the view's aggregates."""


class CategoryDemand(_PlacementView):
    """Placements per product category in sliding event-time windows."""

    def __init__(
        self,
        catalog: DataFrame,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(catalog.sparkSession, folder)
        self.demand = build_totals_table(
            catalog.sparkSession, f"{folder}/demand", _DEMAND_SCHEMA, [*_MEASURE_FIELDS]
        )
        self.catalog = catalog
        self.length = length
        self.slide = slide

    def _add(self, placements: DataFrame, step: Step) -> None:
        windowed = with_product_attributes(
            placements, self.catalog, "category"
        ).withColumn(
            "window_start", window("updated_at", self.length, self.slide)["start"]
        )
        self.demand.upsert(windowed.select(*_DEMAND_SCHEMA.names), step)

    def read(self) -> DataFrame:
        return self.demand.read()


class CustomerSessions(_PlacementView):
    """Checkout sessions: a customer's placements with at most ``gap_minutes`` between them.

    A late placement may extend a session or merge two. Placements are pre-aggregated into gap-sized
    time buckets, so even a hot key such as a shared account feeds at most one row per bucket into
    the window function.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.sessions = build_totals_table(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, [*_MEASURE_FIELDS]
        )
        self.gap = gap_minutes * MINUTE

    def _add(self, placements: DataFrame, step: Step) -> None:
        placements = placements.filter(is_non_empty("customer_id"))
        time_columns = dict.fromkeys(
            ("session_start", "session_end"), col("updated_at")
        )
        partial_sessions = _aggregate_sessions(
            placements.withColumns(time_columns), period_index("updated_at", self.gap)
        )
        existing_sessions = self.sessions.read_keys(
            lambda df: self._near(df, placements)
        )
        merged_sessions = self._joined_up(
            partial_sessions.unionByName(existing_sessions)
        )
        self.sessions.upsert(
            merged_sessions.unionByName(
                negate_measures(existing_sessions, [*_MEASURE_FIELDS])
            ),
            step,
        )

    def _near(self, sessions: DataFrame, placements: DataFrame) -> DataFrame:
        """Return sessions within one gap of the time range of their customer's new placements."""
        customer_bounds = placements.groupBy(col("customer_id").alias("buyer")).agg(
            add_micros(F.min("updated_at"), -self.gap).alias("earliest"),
            add_micros(F.max("updated_at"), self.gap).alias("latest"),
        )
        overlap_condition = "customer_id = buyer AND session_end >= earliest AND session_start <= latest"
        customer_sessions = filter_by_keys(sessions, placements, "customer_id")
        return customer_sessions.join(customer_bounds, expr(overlap_condition), "semi")

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = elapsed_micros(max_previous_end, "session_start") > self.gap
        sessionized = intervals.withColumn("opens", is_new_session).withColumn(
            "session_no", count_if("opens").over(customer_window)
        )
        return _aggregate_sessions(sessionized, col("session_no"))

    def read(self) -> DataFrame:
        return self.sessions.read()


def _aggregate_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.groupBy("customer_id", group_key.alias("part"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _MEASURE_FIELDS),
        )
        .drop("part")
    )
