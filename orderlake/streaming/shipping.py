"""Alerts for orders that breach the shipping SLA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros, when

from orderlake.functions.rules import is_non_empty, is_placement, is_resolution
from orderlake.functions.times import HOUR, at_micros, add_micros
from orderlake.operators.joins import filter_by_keys
from orderlake.operators.totals import negate_measures
from orderlake.schema import TIMESTAMP, LONG, STRING, nullable_schema
from orderlake.session import cached
from orderlake.sinks.keyed import KeyedTable, build_totals_table
from orderlake.sinks.tables import Step, Table, Transform
from orderlake.streaming.batches import LiveView

_MILESTONES_SCHEMA = nullable_schema(
    order_id=STRING, placed_at=TIMESTAMP, resolved_at=TIMESTAMP, updated_at=TIMESTAMP
)
_PENDING_ORDER_SCHEMA = nullable_schema(order_id=STRING, placed_at=TIMESTAMP)
_ALERT_SCHEMA = nullable_schema(
    order_id=STRING,
    placed_at=TIMESTAMP,
    deadline=TIMESTAMP,
    resolved_at=TIMESTAMP,
    raised=LONG,
)


class ShippingBreaches(LiveView):
    """Orders that were not shipped, delivered or cancelled within ``hours`` of being placed.

    Deadlines are checked against the maximum event time seen. Each batch re-evaluates only its own
    orders and those whose deadline has just passed, and retracts alerts invalidated by late events.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 72):
        super().__init__(folder)
        self.orders = KeyedTable(
            spark, f"{folder}/orders", _MILESTONES_SCHEMA, _aggregate_milestones
        )
        self.waiting = Table(
            spark, f"{folder}/waiting", _PENDING_ORDER_SCHEMA, cluster_by=["placed_at"]
        )
        self.alerts = build_totals_table(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, ["raised"]
        )
        self.allowed = hours * HOUR

    def update(self, batch: DataFrame, step: Step) -> None:
        event_time = col("updated_at")
        events = (
            batch.filter(is_non_empty("order_id"))
            .withColumn("placed_at", when(is_placement(), event_time))
            .withColumn("resolved_at", when(is_resolution(), event_time))
        )
        self.orders.upsert(events, step)
        updated_orders = self.orders.rows_of(step)
        self.waiting.append(
            updated_orders.filter("placed_at IS NOT NULL AND resolved_at IS NULL"), step
        )

        last_step = self.alerts.last_step(step.job)
        previous_micros = last_step.position if last_step else None
        current_micros = updated_orders.agg(
            greatest(unix_micros(F.max(event_time)), lit(previous_micros))
        ).first()[0]
        step = step._replace(position=current_micros)
        if previous_micros is None:
            self._reconsider(lambda df: df, step)
        else:
            with cached(
                self._due(previous_micros, current_micros)
                .union(updated_orders.select("order_id"))
                .distinct()
            ) as ids:
                self._reconsider(lambda df: filter_by_keys(df, ids, "order_id"), step)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("raised")

    def _due(self, previous_micros: int, current_micros: int) -> DataFrame:
        bounds = (
            at_micros(micros - self.allowed)
            for micros in (previous_micros, current_micros)
        )
        return (
            self.waiting.read()
            .filter(col("placed_at").between(*bounds))
            .select("order_id")
        )

    def _reconsider(self, key_filter: Transform, step: Step) -> None:
        """Retract the selected orders' alerts and recompute them as of the step's event time."""
        as_of = at_micros(step.position)
        breaches = (
            self.orders.read_keys(key_filter)
            .withColumns(
                {"deadline": add_micros("placed_at", self.allowed), "raised": lit(1)}
            )
            .filter(col("deadline") < coalesce("resolved_at", as_of))
            .select(*_ALERT_SCHEMA.names)
        )
        retractions = negate_measures(self.alerts.read_keys(key_filter), ["raised"])
        self.alerts.upsert(breaches.unionByName(retractions), step)


def _aggregate_milestones(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(
        F.min("placed_at").alias("placed_at"),
        F.min("resolved_at").alias("resolved_at"),
        F.max("updated_at").alias("updated_at"),
    )
