"""Test that streaming view results are independent of batching, arrival order and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from orderlake.operators.joins import filter_by_keys
from orderlake.queries import discover_queries
from orderlake.queries.data_folder import STAGED_TABLES, DataFolder
from orderlake.schema import MESSAGE_SCHEMA, STAGED_ORDER_SCHEMA
from orderlake.sinks.tables import Step
from orderlake.sources.subscription import stream_parquet
from orderlake.streaming.messages import CurrentOrders, DistinctEvents, RejectRate
from orderlake.streaming.placements import CategoryDemand, CustomerSessions
from orderlake.streaming.sales import SalesTotals
from orderlake.streaming.shipping import ShippingBreaches
from orderlake.warehouse.layers import Staging, staging_table
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    staged,
    stored_rows,
    values,
    write_parquet,
)

# Query name -> (view class, source tables, output table that the view writes last).
VIEWS = {
    "stream_current_orders": (CurrentOrders, ["order_messages"], "orders"),
    "stream_distinct_events": (DistinctEvents, ["order_messages"], "events"),
    "stream_reject_rate": (RejectRate, ["order_messages"], "counts"),
    "stream_daily_sales_by_region": (
        SalesTotals,
        list(STAGED_TABLES.values()),
        "totals",
    ),
    "stream_category_demand": (CategoryDemand, ["staged_streaming"], "demand"),
    "stream_customer_sessions": (CustomerSessions, ["staged_streaming"], "sessions"),
    "stream_shipping_breaches": (ShippingBreaches, ["staged_streaming"], "alerts"),
}


@pytest.mark.parametrize("name", VIEWS)
def test_out_of_order_batches_with_restart_match_single_batch(
    spark, awkward_dir, tmp_path: Path, stop_before_commit, name
):
    view_cls, source_tables, last_output = VIEWS[name]
    catalog_or_spark = (
        DataFolder(spark, awkward_dir).catalog()
        if view_cls is CategoryDemand
        else spark
    )
    view = view_cls(catalog_or_spark, f"{tmp_path}/view")
    schema = (
        MESSAGE_SCHEMA if source_tables == ["order_messages"] else STAGED_ORDER_SCHEMA
    )
    rows = [row for table in source_tables for row in stored_rows(awkward_dir, table)]
    random.Random(3).shuffle(rows)

    def process_batches(*batch_ids: int):
        for batch_id in batch_ids:
            write_parquet(
                tmp_path / "in" / f"{batch_id}.parquet", rows[batch_id::3], schema
            )
        stream_df = stream_parquet(
            spark, f"{tmp_path}/in", schema, maxFilesPerTrigger="1"
        )
        return view.catch_up(stream_df)

    process_batches(0)
    stop_before_commit(getattr(view, last_output))
    with pytest.raises(StreamingQueryException):
        process_batches(1, 2)
    assert_same_rows(process_batches(), discover_queries()[name](spark, awkward_dir))


@pytest.fixture
def feed(spark):
    """Apply the next micro-batch to a view and return the updated result."""
    batch_ids = iter(range(100))

    def update(view, *rows: dict):
        view.update(
            create_df(spark, list(rows), STAGED_ORDER_SCHEMA),
            Step("test", next(batch_ids)),
        )
        return view.read()

    return update


def test_region_change_or_cancellation_retracts_order_from_totals(
    spark, tmp_path, feed
):
    view = SalesTotals(spark, str(tmp_path))
    assert values(feed(view, staged("A"), staged("B")), "region", "order_count") == [
        ("North", 2)
    ]
    region_update = staged("A", region="South", ingested_at=at(hours=2))
    cancellation = staged("B", order_status="CANCELLED", ingested_at=at(hours=2))
    assert values(feed(view, region_update, cancellation), "region", "order_count") == [
        ("South", 1)
    ]
    late_update = staged("A", ingested_at=at(hours=1))
    assert values(feed(view, late_update), "region", "order_count") == [("South", 1)]
    assert_same_rows(view.orders.read(), [region_update, cancellation])


def test_daily_sales_view_streams_from_staging_tables(spark, tmp_path):
    staging = Staging.at(spark, f"{tmp_path}/staging")
    view = SalesTotals(spark, f"{tmp_path}/view")
    query = view.follow(staging, "100 milliseconds")
    try:
        for day, table in enumerate(staging):
            table.append(
                create_df(
                    spark,
                    [staged(str(day), updated_at=at(days=day))],
                    STAGED_ORDER_SCHEMA,
                )
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(view.read(), "order_date") == [
        at(days=day).date() for day in range(3)
    ]


def test_view_processes_only_committed_rows_exactly_once(
    spark, tmp_path, stop_before_commit
):
    table = staging_table(spark, f"{tmp_path}/staging")
    view = SalesTotals(spark, f"{tmp_path}/view")
    table.append(create_df(spark, [staged("A")], STAGED_ORDER_SCHEMA))
    view.follow([table]).awaitTermination()
    stop_before_commit(table)
    with pytest.raises(SimulatedJobFailure):
        table.append(create_df(spark, [staged("ABORTED")], STAGED_ORDER_SCHEMA))
    table.rewrite()
    table.append(create_df(spark, [staged("B")], STAGED_ORDER_SCHEMA))
    view.follow([table]).awaitTermination()
    assert values(view.read(), "order_count") == [2]
    assert values(view.orders.added_by([view.orders.version()]), "order_id") == ["B"]


def test_small_batch_scans_small_fraction_of_state_table(spark, tmp_path):
    view = SalesTotals(spark, str(tmp_path))
    num_rows = 1_000_000
    ids_df = spark.range(num_rows).selectExpr("string(xxhash64(id)) AS order_id")
    literal_columns = {
        name: lit(value) for name, value in staged().items() if name != "order_id"
    }
    view.orders.append(ids_df.withColumns(literal_columns).coalesce(2))
    batch_df = create_df(spark, [staged(ids_df.first().order_id)], STAGED_ORDER_SCHEMA)

    existing_df = view.orders.read_keys(
        lambda df: filter_by_keys(df, batch_df, "order_id")
    )
    assert len(existing_df.collect()) == 1
    scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= num_rows / 20


def test_late_order_merges_two_sessions(spark, tmp_path, feed):
    view = CustomerSessions(spark, str(tmp_path))
    first_order, late_order, last_order = (
        staged(str(n), updated_at=at(minutes=n)) for n in (0, 30, 60)
    )
    order_after_gap = staged("apart", updated_at=at(minutes=90, microseconds=1))
    assert values(
        feed(view, first_order, last_order, order_after_gap), "placements"
    ) == [1, 1, 1]
    sessions_df = feed(view, late_order, first_order | {"ingested_at": at(days=9)})
    assert values(sessions_df, "session_start", "session_end", "placements") == [
        (at(), at(minutes=60), 3),
        (order_after_gap["updated_at"], order_after_gap["updated_at"], 1),
    ]


def test_shipping_alert_is_raised_as_event_time_advances_and_retracted_by_late_event(
    spark, tmp_path, feed
):
    def make_shipped_event(order_id: str, **time_offset: float) -> dict:
        return staged(order_id, order_status="SHIPPED", updated_at=at(**time_offset))

    view = ShippingBreaches(spark, str(tmp_path))
    assert feed(view).isEmpty()
    assert feed(
        view, staged("A"), staged("B"), make_shipped_event("X", hours=72)
    ).isEmpty()
    assert values(
        feed(view, make_shipped_event("Y", hours=72, microseconds=1)), "order_id"
    ) == ["A", "B"]
    alerts_df = feed(
        view, make_shipped_event("A", hours=72), make_shipped_event("B", hours=80)
    )
    assert values(alerts_df, "order_id", "resolved_at") == [("B", at(hours=80))]
