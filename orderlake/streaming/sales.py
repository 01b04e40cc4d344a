"""Sales totals maintained incrementally from the streams of all three staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.sinks.tables import Step
from orderlake.streaming.batches import LiveView
from orderlake.warehouse.incremental import (
    DAY_AND_REGION,
    build_merged_orders_table,
    get_order_changes,
    compute_sales_deltas,
    build_sales_table,
)


class SalesTotals(LiveView):
    """Maintains the merged ``orders`` and their ``totals``, grouped by the ``by`` columns.

    When an order is updated, changes group or is cancelled, its previous contribution is retracted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by: Sequence[str] = DAY_AND_REGION
    ):
        super().__init__(folder)
        self.orders = build_merged_orders_table(spark, f"{folder}/orders_enriched")
        self.totals = build_sales_table(spark, f"{folder}/totals", by)
        self.by = by

    def update(self, batch: DataFrame, step: Step) -> None:
        self.orders.upsert(batch, step)
        self.totals.append(
            compute_sales_deltas(get_order_changes(self.orders, step), self.by), step
        )

    def read(self) -> DataFrame:
        return self.totals.read()
