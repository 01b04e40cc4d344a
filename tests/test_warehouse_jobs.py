from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from orderlake.audits.marts import run_release_checks
from orderlake.plans.increments import ChangeFeed, RestatedSales, merge_increment
from orderlake.plans.platform import IngestClock, Schedule, Platform, Sources
from orderlake.plans.refresh import (
    control_totals,
    refresh_daily_sales,
    refresh_warehouse,
)
from orderlake.plans.upkeep import prune_superseded
from orderlake.queries import sql
from orderlake.queries.data_folder import DataFolder
from orderlake.queries.upkeep import EARLIER_RUNS
from orderlake.queries.warehouse import publish_sql_catalog
from orderlake.schema import (
    BUCKET_OBJECT_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    SOURCE_ORDER_SCHEMA,
    STAGED_ORDER_SCHEMA,
)
from orderlake.warehouse.incremental import build_merged_orders_table
from orderlake.warehouse.layers import Staging, Warehouse, staging_table
from orderlake.warehouse.merge import merge_lanes
from orderlake.warehouse.sales import daily_sales_by_region
from tests.support.awkward import make_csv_file, make_csv_record, make_event_json
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    group_rows,
    run_duckdb_query,
    staged,
    stored_rows,
    to_dicts,
    values,
    write_parquet,
)


def test_readers_see_last_complete_release_when_refresh_fails(
    spark, tmp_path, stop_before_commit
):
    def make_lanes(*order_ids: str):
        return {
            "batch": create_df(
                spark, [staged(order_id) for order_id in order_ids], STAGED_ORDER_SCHEMA
            )
        }

    def get_control_amounts() -> set:
        return set(values(control_totals(warehouse.latest()), "amount"))

    warehouse = Warehouse.at(spark, str(tmp_path))
    catalog_df = create_df(spark, [], PRODUCT_SCHEMA)
    with pytest.raises(FileNotFoundError):
        warehouse.latest()
    refresh_warehouse(make_lanes("A"), catalog_df, warehouse)

    stop_before_commit(warehouse.tables["agg_daily_sales"])
    with pytest.raises(SimulatedJobFailure):
        refresh_warehouse(make_lanes("A", "B"), catalog_df, warehouse)
    refresh_daily_sales(make_lanes("A", "B", "C"), warehouse)
    assert get_control_amounts() == {None, 10}
    released_folders = [
        f"file:{path}"
        for path in warehouse.tables["orders_enriched"].folders(version=1)
    ]
    assert not set(released_folders).intersection(
        warehouse.unused_folders(timedelta(0))
    )
    assert warehouse.latest("orders_enriched")["orders_enriched"].count() == 3

    refresh_warehouse(make_lanes("A", "B"), catalog_df, warehouse)
    assert get_control_amounts() == {None, 20}
    assert set(released_folders).issubset(warehouse.unused_folders(timedelta(0)))


def test_catalog_views_reflect_registered_release(spark, tmp_path):
    warehouse = Warehouse.at(spark, f"{tmp_path}/the lake")
    for order_count in (1, 2):
        lanes = {
            "batch": create_df(
                spark, [staged(str(n)) for n in range(order_count)], STAGED_ORDER_SCHEMA
            )
        }
        warehouse.register(
            refresh_warehouse(lanes, create_df(spark, [], PRODUCT_SCHEMA), warehouse)
        )
        assert spark.table("curated.orders_enriched").schema == STAGED_ORDER_SCHEMA
        assert values(spark.table("marts.agg_daily_sales"), "order_count") == [
            order_count
        ]


def test_release_checks_pass_valid_tables_and_detect_corruption(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    warehouse = Warehouse.at(spark, str(tmp_path))
    tables = warehouse.read(refresh_warehouse(data.lanes(), data.catalog(), warehouse))
    assert set(values(run_release_checks(tables), "failing_keys")) == {0}

    products_df = tables["dim_product"]
    customers_df = tables["dim_customer"]
    tables["dim_product"] = products_df.union(products_df.filter("product_id = 'P1'"))
    tables["dim_customer"] = customers_df.filter("customer_id != 'GUEST'")
    failed_checks_df = run_release_checks(tables).filter("failing_keys > 0")
    assert values(failed_checks_df, *failed_checks_df.columns) == [
        ("dim_customer", "agrees_with_facts", 2),
        ("dim_product", "unique_key", 1),
    ]

    tables = warehouse.latest()
    corrupted_tables = {
        "agg_daily_sales": tables["agg_daily_sales"].withColumn("units", lit(999)),
        "customer_lifetime_value": tables["customer_lifetime_value"].withColumn(
            "lifetime_value", lit(0)
        ),
        "top_products_by_revenue": tables["top_products_by_revenue"].limit(0),
    }
    failed_checks_df = run_release_checks(tables | corrupted_tables).filter(
        "failing_keys > 0"
    )
    assert values(failed_checks_df, "table_name") == list(corrupted_tables)


def test_concurrent_refreshes_publish_isolated_releases(spark, tmp_path, monkeypatch):
    def refresh(order_count: int, target: Warehouse) -> int:
        lanes = {
            "batch": create_df(
                spark, [staged(str(n)) for n in range(order_count)], STAGED_ORDER_SCHEMA
            )
        }
        return refresh_daily_sales(lanes, target)

    warehouse, concurrent_warehouse = (
        Warehouse.at(spark, str(tmp_path)) for _ in range(2)
    )
    sales_table = warehouse.tables["daily_sales_by_region"]
    original_replace = sales_table.replace
    monkeypatch.setattr(
        sales_table,
        "replace",
        lambda df: refresh(2, concurrent_warehouse) and original_replace(df),
    )
    assert refresh(1, warehouse) == 2
    for release, expected_count in [(1, 2), (2, 1)]:
        orders_df, sales_df = warehouse.read(release).values()
        assert (
            [orders_df.count()] == values(sales_df, "order_count") == [expected_count]
        )


def test_staging_views_show_only_committed_rows(spark, tmp_path, stop_before_commit):
    staging = Staging.at(spark, f"{tmp_path}/the lake")
    rows = [
        staged("A"),
        staged("B", updated_at=at(days=1)),
        staged("C", order_date=None),
    ]
    staging.uploads.adopt(
        write_parquet(tmp_path / "old", rows[:1], STAGED_ORDER_SCHEMA)
    )
    staging.uploads.append(create_df(spark, rows[1:], STAGED_ORDER_SCHEMA))
    stop_before_commit(staging.uploads)
    with pytest.raises(SimulatedJobFailure):
        staging.uploads.append(create_df(spark, rows, STAGED_ORDER_SCHEMA))
    staging.register()
    combined_df = spark.sql(
        "TABLE staging.raw_orders_batch UNION ALL TABLE staging.raw_orders_uploads"
    )
    assert combined_df.schema == STAGED_ORDER_SCHEMA
    assert_same_rows(combined_df, rows)


def test_data_dictionary_describes_all_eleven_tables(spark, awkward_dir):
    columns_by_table = group_rows(
        to_dicts(publish_sql_catalog(spark, awkward_dir)), "layer", "table_name"
    )
    assert len(columns_by_table) == 11
    upload_rows = stored_rows(awkward_dir, "staged_uploads")
    non_null_counts = {
        name: sum(row[name] is not None for row in upload_rows)
        for name in STAGED_ORDER_SCHEMA.names
    }
    assert [
        tuple(row.values())[2:]
        for row in columns_by_table["staging", "raw_orders_uploads"]
    ] == [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            len(upload_rows),
            non_null_counts[field.name],
        )
        for position, field in enumerate(STAGED_ORDER_SCHEMA, 1)
    ]
    assert [
        row["data_type"] for row in columns_by_table["marts", "agg_daily_sales"]
    ] == [*("date", "bigint", "bigint", "decimal(28,2)")]


def test_merges_late_arriving_load_with_older_ingestion_timestamp(spark, tmp_path):
    staging = Staging.at(spark, f"{tmp_path}/staging")
    orders_table = build_merged_orders_table(spark, f"{tmp_path}/o")
    sales = RestatedSales(spark, str(tmp_path))
    for table, order_id, hours in zip(
        staging, ("A", "SLOW", "C"), (5, 1, 6), strict=True
    ):
        table.append(
            create_df(
                spark,
                [staged(order_id, ingested_at=at(hours=hours))],
                STAGED_ORDER_SCHEMA,
            )
        )
        merge_increment(staging, orders_table, [sales])
    assert values(orders_table.read(), "order_id") == ["A", "C", "SLOW"]
    assert values(sales.totals.read(), "order_count") == [3]


def test_incremental_merge_recovers_from_failures_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    data = DataFolder(spark, awkward_dir)
    orders_table = build_merged_orders_table(spark, f"{tmp_path}/orders")
    change_feed = ChangeFeed(spark, f"{tmp_path}/feed")
    sales = RestatedSales(spark, str(tmp_path))

    output_tables = (sales.totals, change_feed.log, sales.log)
    staging = staging_table(spark, f"{tmp_path}/staging")
    for batch_df, failing_table in zip(
        data.staged_between(EARLIER_RUNS), output_tables, strict=True
    ):
        staging.append(batch_df)
        stop_before_commit(failing_table)
        with pytest.raises(SimulatedJobFailure):
            merge_increment([staging], orders_table, [change_feed, sales])
    for _ in range(2):
        merge_increment([staging], orders_table, [change_feed, sales])

    assert_same_rows(orders_table.read(), data.orders())
    assert_same_rows(sales.totals.read(), daily_sales_by_region(data.orders()))
    statements = sql.load_statements()
    assert_same_rows(
        change_feed.log.read(),
        run_duckdb_query(awkward_dir, statements["merge_orders_incremental"]),
    )
    restated_df = sales.log.read().filter("increment = 2").drop("increment")
    assert_same_rows(
        restated_df,
        run_duckdb_query(awkward_dir, statements["refresh_sales_incremental"]),
    )


def test_pruning_preserves_merge_result_and_is_idempotent(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    staging = data.seed(Staging.at(spark, str(tmp_path)))
    assert sum(values(prune_superseded(staging), "deleted_rows")) > 0
    assert_same_rows(merge_lanes(staging.read()), data.orders())
    versions = [table.version() for table in staging]
    assert sum(values(prune_superseded(staging), "deleted_rows")) == 0
    assert [table.version() for table in staging] == versions


def test_pruning_rewrites_only_partitions_with_superseded_rows(spark, tmp_path):
    staging = Staging.at(spark, f"{tmp_path}/the lake")
    rows = [
        staged("A"),
        staged("B", updated_at=at(days=1)),
        staged("A", updated_at=at(days=99)),
    ]
    staging.uploads.append(create_df(spark, rows, STAGED_ORDER_SCHEMA))
    _, *unchanged_folders = staging.uploads.folders()
    prune_superseded(staging)
    assert staging.uploads.folders() == unchanged_folders
    assert_same_rows(staging.uploads.read(), rows[1:])


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes one new order to each source and returns the sources."""

    def write_source_orders(order_number: int) -> Sources:
        row = staged(f"DATABASE {order_number}") | {
            "message_id": order_number,
            "publish_time": at(),
            "payload": make_event_json(order_id=f'"EVENT {order_number}"').encode(),
            "object_id": order_number,
            "object_name": "raw/uploads/a",
            "finalized_at": at(),
            "content": make_csv_file(make_csv_record(f"UPLOAD {order_number}")),
        }
        for source_name, schema in [
            ("db_orders", SOURCE_ORDER_SCHEMA),
            ("order_messages", MESSAGE_SCHEMA),
            ("bucket_objects", BUCKET_OBJECT_SCHEMA),
        ]:
            # The stream may be running, so publish each file with an atomic rename.
            temp_file = tmp_path / f"{source_name}.parquet" / "_draft"
            write_parquet(temp_file, [row], schema)
            temp_file.rename(temp_file.with_name(f"{order_number}.parquet"))
        data = DataFolder(spark, str(tmp_path))
        return Sources(data.database(), data.message_stream(), data.bucket())

    return write_source_orders


def test_rerunning_all_sources_after_failure_loads_no_duplicates(
    spark, tmp_path, arrive, stop_before_commit
):
    platform = Platform(spark, f"{tmp_path}/lake")
    sources = arrive(1)
    clock = IngestClock.on_arrival(at())
    stop_before_commit(platform.staging.uploads.ensure())
    with pytest.raises(SimulatedJobFailure):
        platform.load_to_sales(sources, clock)
    assert values(platform.load_to_sales(sources, clock), "order_count") == [3]
    assert [table.read().count() for table in platform.staging] == [1, 1, 1]


def test_running_platform_publishes_orders_arriving_between_refreshes(
    spark, tmp_path, arrive
):
    def get_order_ids(release: int) -> list[str]:
        return values(platform.warehouse.read(release)["fact_orders"], "order_id")

    platform = Platform(spark, f"{tmp_path}/lake", with_serving=True)
    schedule = Schedule(
        "200 milliseconds", refresh_every=timedelta(0), refreshes=2, writes_per_date=1
    )
    releases = platform.run(
        arrive(1), lambda: create_df(spark, [], PRODUCT_SCHEMA), schedule
    )
    first_release = next(releases)
    arrive(2)
    (second_release,) = releases

    assert set(get_order_ids(first_release)) - {"EVENT 1"} == {"DATABASE 1", "UPLOAD 1"}
    assert get_order_ids(second_release) == [
        "DATABASE 1",
        "EVENT 1",
        "EVENT 2",
        "UPLOAD 1",
        "UPLOAD 2",
    ]
    assert values(platform.serving.read(), "order_id") == ["EVENT 2"]
    assert len(platform.staging.uploads.folders()) == 1
    assert not spark.streams.active
