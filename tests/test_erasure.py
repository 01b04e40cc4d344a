import re

import pytest

from orderlake.plans import erasure
from orderlake.plans.erasure import erase_customers
from orderlake.plans.platform import Platform
from orderlake.plans.refresh import refresh_warehouse
from orderlake.queries import upkeep
from orderlake.queries.data_folder import STAGED_TABLES
from orderlake.schema import ERASURE_REQUEST_SCHEMA, PRODUCT_SCHEMA, STAGED_ORDER_SCHEMA
from tests.support import plain
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import (
    at,
    create_df,
    staged,
    stored_rows,
    to_dicts,
    values,
    write_parquet,
)


def read_erasure_customer_ids(data_dir: str) -> set[str]:
    return {row["customer_id"] for row in stored_rows(data_dir, "erasure_requests")} - {
        None,
        "",
    }


def test_failed_erasure_completes_on_retry_and_blocks_time_travel(
    spark, tmp_path, stop_before_commit
):
    platform = Platform(spark, str(tmp_path), with_serving=True)
    catalog_df = create_df(spark, [], PRODUCT_SCHEMA)
    staging = platform.staging
    staging.batch.append(
        create_df(spark, [staged("A", customer_id="ASKED")], STAGED_ORDER_SCHEMA)
    )
    events = [
        staged("A", ingested_at=at(hours=1)),
        staged("B"),
        staged("", customer_id="ASKED"),
    ]
    staging.streaming.append(
        create_df(spark, [*events, staged("", customer_id=None)], STAGED_ORDER_SCHEMA)
    )
    platform.serving.backfill(staging.streaming.read())
    pre_erasure_version = refresh_warehouse(
        staging.read(), catalog_df, platform.warehouse
    )

    requests_df = create_df(
        spark, [{"customer_id": "ASKED"}, {"customer_id": None}], ERASURE_REQUEST_SCHEMA
    )
    stop_before_commit(staging.streaming)
    with pytest.raises(SimulatedJobFailure):
        erase_customers(requests_df, catalog_df, platform)
    erase_customers(requests_df, catalog_df, platform)

    assert values(platform.warehouse.latest()["fact_orders"], "order_id") == ["", "B"]
    assert values(platform.serving.read(), "row_key", "order_id") == [
        ("C1#2025-03-01", "B")
    ]
    assert values(staging.streaming.added_by([1]), "order_id") == ["", "B"]
    for read in (
        platform.warehouse.read,
        staging.batch.read,
        platform.serving.table.read,
    ):
        with pytest.raises(FileNotFoundError, match="erased"):
            read(pre_erasure_version)


def test_directories_with_matching_customer_are_not_rescanned(
    spark, tmp_path, monkeypatch
):
    platform = Platform(spark, str(tmp_path / "lake"))
    streaming = platform.staging.streaming
    external_rows = [staged("A", customer_id="ASKED"), staged("B")]
    streaming.adopt(
        write_parquet(tmp_path / "earlier.parquet", external_rows, STAGED_ORDER_SCHEMA)
    )
    streaming.append(
        create_df(
            spark, [staged("C", customer_id="ASKED"), staged("D")], STAGED_ORDER_SCHEMA
        )
    )
    input_files = streaming.read().inputFiles()
    scanned_files = []
    original_marked = erasure._marked

    def record_scanned_files(df, **kwargs):
        scanned_files.extend(df.inputFiles())
        return original_marked(df, **kwargs)

    monkeypatch.setattr(erasure, "_marked", record_scanned_files)
    requests_df = create_df(spark, [{"customer_id": "ASKED"}], ERASURE_REQUEST_SCHEMA)
    erase_customers(requests_df, create_df(spark, [], PRODUCT_SCHEMA), platform)

    assert sorted(scanned_files) == sorted(input_files)
    assert values(streaming.read(), "order_id") == ["B", "D"]


@pytest.mark.parametrize("huge", [False, True])
def test_erases_order_versions_in_directories_without_matching_customer(
    spark, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    platform = Platform(spark, str(tmp_path / "data" / "lake"))
    batch, streaming, uploads = platform.staging
    external_rows = [staged("A", customer_id=None), staged("B")]
    batch.adopt(
        write_parquet(
            tmp_path / "data" / "batch.parquet", external_rows, STAGED_ORDER_SCHEMA
        )
    )
    customer_rows = [
        staged(order_id, customer_id="ASKED") for order_id in ("A", "A", "", None)
    ]
    streaming.append(
        create_df(
            spark,
            [*customer_rows, staged(""), staged(None), staged(None)],
            STAGED_ORDER_SCHEMA,
        )
    )
    streaming.append(create_df(spark, [staged("A")], STAGED_ORDER_SCHEMA))
    upload_rows = [
        staged("A", order_date=None),
        staged("A", updated_at=at(days=1)),
        *[staged("C")] * 2,
    ]
    uploads.append(create_df(spark, upload_rows, STAGED_ORDER_SCHEMA))
    unaffected_partitions = [
        path for path in uploads.folders() if path.endswith("2025-03-01")
    ]

    requests = [
        {"customer_id": customer_id} for customer_id in ("ASKED", "ASKED", "", None)
    ]
    erase_customers(
        create_df(spark, requests, ERASURE_REQUEST_SCHEMA),
        create_df(spark, [], PRODUCT_SCHEMA),
        platform,
    )

    remaining_order_ids = [
        values(table.read(), "order_id") for table in platform.staging
    ]
    assert remaining_order_ids == [["B"], [None, None, ""], ["C", "C"]]
    assert uploads.folders() == unaffected_partitions


def test_reports_totals_before_and_after_erasure(spark, awkward_dir):
    def compute_totals(rows: list[dict]) -> tuple:
        return len(rows), sum(row["order_total"] for row in rows)

    customer_ids = read_erasure_customer_ids(awkward_dir)
    staged_rows = plain.read_staged_rows(awkward_dir)
    order_ids = {
        row["order_id"] for row in staged_rows if row["customer_id"] in customer_ids
    } - {None, ""}

    def drop_erased(rows: list[dict]) -> list[dict]:
        return [
            r
            for r in rows
            if not (r["customer_id"] in customer_ids or r["order_id"] in order_ids)
        ]

    tables = {name: stored_rows(awkward_dir, name) for name in STAGED_TABLES.values()}
    expected = {
        name: (*compute_totals(rows), *compute_totals(drop_erased(rows)))
        for name, rows in tables.items()
    }
    merged = plain.merge_orders(staged_rows), plain.merge_orders(
        drop_erased(staged_rows)
    )
    expected["fact_orders"] = (*compute_totals(merged[0]), *compute_totals(merged[1]))

    report_df = upkeep.erase_customers(spark, awkward_dir)
    columns = "rows_before", "amount_before", "rows_after", "amount_after"
    rows = values(report_df, "table_name", *columns)
    assert len(rows) == 12
    assert {row[0]: row[1:] for row in rows if row[0] in expected} == expected


@pytest.mark.parametrize("max_patterns", [1000, 1])
def test_customer_id_occurrences_match_regex_search(
    spark, awkward_dir, monkeypatch, max_patterns
):
    monkeypatch.setattr("orderlake.audits.mentions.MAX_PATTERNS", max_patterns)
    expected = set()
    for table in ("order_messages", "event_files", "bucket_objects"):
        for record_id, *_, content in map(dict.values, stored_rows(awkward_dir, table)):
            content_bytes = content.encode() if isinstance(content, str) else content
            for customer_id in read_erasure_customer_ids(awkward_dir):
                token_pattern = rb"(?<![A-Za-z0-9-])(?=%s(?![A-Za-z0-9-]))" % re.escape(
                    customer_id.encode()
                )
                if offsets := [
                    match.start() for match in re.finditer(token_pattern, content_bytes)
                ]:
                    expected.add(
                        (table, str(record_id), customer_id, len(offsets), offsets[0])
                    )
    actual = to_dicts(upkeep.locate_erased_customers(spark, awkward_dir))
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected) != []
