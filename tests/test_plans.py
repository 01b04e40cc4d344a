"""Test the physical plan properties that determine whether the jobs scale to large datasets."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from orderlake.lanes.events import stage_events, filter_valid_events
from orderlake.lanes.snapshot import stage_snapshot
from orderlake.queries import audits, ingest, reports
from orderlake.queries.data_folder import DataFolder
from orderlake.warehouse.sales import top_products_by_revenue


@pytest.fixture
def data(spark, sample_dir, settings) -> DataFolder:
    truncation_configs = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    settings(dict.fromkeys(truncation_configs, "1000"))
    return DataFolder(spark, sample_dir)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def test_order_merge_shuffles_once_after_map_side_deduplication(data):
    plan = get_query_plan(data.orders())
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 1, Partial", plan)


def test_top_products_avoids_global_sort(data):
    assert "TakeOrderedAndProject" in get_query_plan(
        top_products_by_revenue(data.orders())
    )


def test_sales_cube_does_not_shuffle_customers_per_grouping_set(spark, data):
    after_expand, before_expand = get_query_plan(
        reports.sales_cube(spark, data.folder)
    ).split("+- Expand")
    (partitioning,) = re.findall(r"Exchange (.*)", after_expand)
    assert "customer_id" not in partitioning
    window_plan, aggregate_plan = re.split(
        r"Exchange hashpartitioning\(customer_id.*BY_NUM.*\n", before_expand
    )
    assert (window_plan.count("Exchange"), window_plan.count("+- Sort")) == (0, 3)
    assert "HashAggregate" in aggregate_plan.splitlines()[0]


def test_snapshot_filters_are_pushed_down(data):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", get_query_plan(stage_snapshot(data.extract()))
    )
    assert "IsNotNull(order_id)" in pushed_filters
    assert "GreaterThan(quantity" in pushed_filters
    assert "GreaterThanOrEqual(unit_price" in pushed_filters


def test_payload_is_parsed_once_in_jvm_regardless_of_filters(data):
    staged_df = stage_events(filter_valid_events(data.messages()))
    plan = get_query_plan(staged_df.filter("quantity > 1 AND region > ''"))
    assert plan.count("from_json(") == 1
    (fallback_udf_node,) = (line for line in plan.splitlines() if "Python" in line)
    assert (
        "ArrowEvalPython [read(CASE WHEN greatest(isnull(members" in fallback_udf_node
    )


@pytest.mark.parametrize(
    "query",
    [ingest.gate_upload_files, ingest.read_csv_by_header, audits.upload_record_errors],
)
def test_upload_is_scanned_and_parsed_once(spark, data, query):
    plan = get_query_plan(query(spark, data.folder))
    assert plan.count("FileScan") == plan.count("regexp_extract_all(text") == 1
    assert "StringStartsWith(object_name,raw/uploads/)" in plan
    assert "Python" not in plan


def test_report_scan_prunes_unused_columns(spark, data):
    plan = get_query_plan(audits.serving_key_collisions(spark, data.folder))
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,order_date:date>" in plan
    )


def test_catalog_is_broadcast_only_when_small(spark, data, request):
    assert "BroadcastHashJoin" in get_query_plan(
        reports.cancellation_rates(spark, data.folder)
    )
    request.getfixturevalue("as_if_huge")
    plan = get_query_plan(reports.cancellation_rates(spark, data.folder))
    assert "Broadcast" not in plan
    assert "_salt" in plan
