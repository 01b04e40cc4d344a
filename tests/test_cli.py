from datetime import UTC, datetime

import pytest

from orderlake.cli import main
from orderlake.plans.platform import Platform
from orderlake.schema import (
    ERASURE_REQUEST_SCHEMA,
    PRODUCT_SCHEMA,
    SOURCE_ORDER_SCHEMA,
    STAGED_ORDER_SCHEMA,
)
from tests.support.awkward import make_csv_file, make_csv_record, make_event_json
from tests.support.rows import create_df, staged, values, write_parquet


@pytest.fixture
def orderlake(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its report."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "report")
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_command


def test_end_to_end_from_raw_files_to_mart_queries(spark, orderlake, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    export_path = write_parquet(
        tmp_path / "export", [staged("DATABASE")], SOURCE_ORDER_SCHEMA
    )
    products = [{"product_id": "P1", "category": "Tea"}]
    catalog_path = write_parquet(tmp_path / "catalog", products, PRODUCT_SCHEMA)
    lowercase_status_event = make_event_json(
        order_id='"REPLAYED"', order_status='"placed"'
    )
    (tmp_path / "events").mkdir()
    (tmp_path / "events/a.jsonl").write_text(
        make_event_json(order_id='"EVENT"') + "\n" + lowercase_status_event
    )
    (tmp_path / "raw/uploads").mkdir(parents=True)
    (tmp_path / "raw/uploads/a.csv").write_bytes(
        make_csv_file(make_csv_record("UPLOAD"))
    )

    orderlake("snapshot", *lake_args, "--database", export_path)
    orderlake(
        "events", *lake_args, "--source", "text", "--option", f"path={tmp_path}/events"
    )
    orderlake("replay", *lake_args)
    assert values(
        orderlake("uploads", *lake_args, "--bucket", tmp_path), "verdict"
    ) == ["accepted"]
    assert values(orderlake("compact", *lake_args), "order_count") == [1, 1, 2]
    count_query = "SELECT count(*) AS n FROM (TABLE raw_orders_batch UNION ALL TABLE raw_orders_uploads)"
    assert values(orderlake("sql", *lake_args, count_query), "n") == [2]
    assert (
        orderlake(
            "refresh", *lake_args, "--catalog", catalog_path, "--register", *"abc"
        ).count()
        == 8
    )
    assert spark.table("a.raw_orders_streaming").count() == 2

    mart_query = (
        "SELECT order_id, category FROM fact_orders JOIN dim_product USING (product_id)"
    )
    assert values(orderlake("sql", *lake_args, mart_query), "order_id", "category") == [
        (order_id, "Tea") for order_id in ("DATABASE", "EVENT", "REPLAYED", "UPLOAD")
    ]
    report_df = orderlake("query", "cancellation_rates", "--data", tmp_path / "lake")
    assert values(report_df, "category", "orders") == [("Tea", 4)]

    requests_path = write_parquet(
        tmp_path / "requests", [{"customer_id": "C1"}], ERASURE_REQUEST_SCHEMA
    )
    erasure_report_df = orderlake(
        "erase", requests_path, *lake_args, "--catalog", catalog_path
    )
    assert values(erasure_report_df.filter("row_count > 0"), "table_name") == [
        "dim_product"
    ]


def test_staging_consumers_process_new_rows(spark, orderlake, tmp_path):
    lake_args = ("--lake", tmp_path)
    streaming = Platform(spark, str(tmp_path)).staging.streaming
    for order_id in "AB":
        row = staged(order_id, ingested_at=datetime.now(UTC))
        streaming.append(create_df(spark, [row], STAGED_ORDER_SCHEMA))
        restated_df = orderlake("merge", *lake_args)
    assert values(restated_df, "old_order_count", "new_order_count") == [(1, 2)]
    assert values(orderlake("live", "daily_sales", *lake_args), "order_count") == [2]
    assert values(orderlake("live", "customer_sessions", *lake_args), "placements") == [
        2
    ]
    assert values(orderlake("serve", *lake_args), "order_id") == ["B"]


def test_check_exits_with_error_on_data_quality_failure(orderlake, tmp_path):
    catalog_path = write_parquet(
        tmp_path / "catalog", [{"product_id": "P1"}] * 2, PRODUCT_SCHEMA
    )
    orderlake("refresh", "--lake", tmp_path, "--catalog", catalog_path)
    with pytest.raises(SystemExit, match="dim_product fails unique_key on 1 keys"):
        orderlake("check", "--lake", tmp_path)


def test_files_are_published_and_unpublished_events_are_backfilled(
    orderlake, tmp_path, capsys
):
    (tmp_path / "a.jsonl").write_text(
        f"{make_event_json()}\n\n{make_event_json(quantity='0')}\n"
    )
    skipped_df = orderlake("publish", tmp_path / "a.jsonl", tmp_path / "subscription")
    assert values(skipped_df, "line_no", "verdict") == [(3, "nonpositive_quantity")]
    assert "published 1 messages" in capsys.readouterr().out

    (tmp_path / "b.jsonl").write_text(
        make_event_json() + "\n" + make_event_json(order_id='"LOST"')
    )
    paths = (tmp_path / "b.jsonl", tmp_path / "subscription")
    assert values(orderlake("backfill", *paths, "--lake", tmp_path), "order_id") == [
        "LOST"
    ]


def test_leftovers_lists_obsolete_files_without_deleting_them(orderlake, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    export_path = write_parquet(tmp_path / "export", [staged()], SOURCE_ORDER_SCHEMA)
    rejected_file = tmp_path / "raw/uploads/empty.csv"
    rejected_file.parent.mkdir(parents=True)
    rejected_file.touch()
    orderlake("uploads", *lake_args, "--bucket", tmp_path)
    (empty_load_dir,) = (tmp_path / "lake/staging/uploads/data").iterdir()
    orderlake("snapshot", *lake_args, "--database", export_path)
    (first_snapshot_dir,) = (tmp_path / "lake/staging/batch/data").iterdir()
    orderlake("snapshot", *lake_args, "--database", export_path)

    report_df = orderlake(
        "leftovers", *lake_args, "--grace-days", 0, "--bucket", tmp_path
    )
    expected = (first_snapshot_dir, empty_load_dir, rejected_file)
    assert values(report_df, "path") == [f"file:{path}" for path in expected]
    assert first_snapshot_dir.exists() and rejected_file.exists()


def test_named_query_prints_result(spark, sample_dir, capsys):
    main(["query", "source_row_counts", "--data", sample_dir], spark)
    assert "uploads" in capsys.readouterr().out
