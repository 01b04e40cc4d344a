"""Test ingestion and warehouse rules using synthetic cases with hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

from orderlake.lanes.events import judge_events
from orderlake.lanes.snapshot import stage_snapshot
from orderlake.lanes.uploads import validate_files, read_csv_by_header
from orderlake.schema import (
    BUCKET_OBJECT_SCHEMA,
    MESSAGE_SCHEMA,
    SOURCE_ORDER_SCHEMA,
    STAGED_ORDER_SCHEMA,
)
from orderlake.warehouse import sales, star
from orderlake.warehouse.merge import latest_by_ingest
from tests.support import plain
from tests.support.awkward import (
    HEADER,
    make_csv_file,
    make_csv_record,
    make_event_json,
)
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    pick,
    staged,
    to_dicts,
    values,
)

EVENT_CASES = [
    (make_event_json(), {"verdict": "valid", "order_total": 19}),
    (
        make_event_json(region="null", unit_price="-1"),
        {"verdict": "valid", "region": None},
    ),
    (make_event_json(quantity="3.7"), {"quantity": 3}),
    (make_event_json(quantity='" 3 "'), {"quantity": 3}),
    (
        make_event_json(quantity="true", unit_price="2.675"),
        {"quantity": 1, "order_total": Decimal("2.68")},
    ),
    (
        make_event_json(quantity="1", unit_price="-0.005"),
        {"order_total": Decimal("-0.01")},
    ),
    *(
        (make_event_json(order_id=number), {"order_id": number})
        for number in (
            "17",
            "12.50",
            "1e2",
            "-0",
            "1e999",
            "12345678901234567.1",
            "[1.50]",
        )
    ),
    (
        make_event_json(unit_price="123456789012.123456e0"),
        {"unit_price": Decimal("123456789012.123456")},
    ),
    (
        make_event_json(quantity="9007199254740993e0", unit_price="0"),
        {"quantity": 9007199254740993},
    ),
    (
        make_event_json(quantity="2." + "9" * 60, unit_price="4.9999999999999999e-7"),
        {"quantity": 2},
    ),
    (
        make_event_json(unit_price="4.9999999999999999e-7"),
        {"verdict": "valid", "unit_price": 0},
    ),
    (make_event_json(quantity='{"a":1,"a":2}'), {"verdict": "bad_quantity"}),
    (make_event_json(extra="1" * 5000), {"verdict": "valid", "order_total": 19}),
    (make_event_json(extra="[" * 100_000 + "]" * 100_000), {"verdict": "valid"}),
    (make_event_json(extra="[" * 2000 + "]" * 1999), {"verdict": "bad_json"}),
    (make_event_json(**{"k" * 60_000: "1"}), {"verdict": "valid"}),
    (
        make_event_json(**{"k" * 60_000: "1"}, region=None, order_id="null"),
        {"missing": "region"},
    ),
    (
        make_event_json(region=f'"{"r" * 21_000_000}"'),
        {"verdict": "valid", "order_id": "A"},
    ),
    (
        make_event_json(
            event_timestamp='"2026-01-01T23:30:00-05:00"', created_at='"2020-01-01"'
        ),
        {
            "created_at": datetime(2026, 1, 2, 4, 30, tzinfo=UTC),
            "order_date": date(2026, 1, 1),
        },
    ),
    (make_event_json() + make_event_json(), {"verdict": "bad_json"}),
    (f"[{make_event_json()}]", {"verdict": "bad_json"}),
    (
        make_event_json(region=None, order_id=None),
        {"verdict": "missing_keys", "missing": "order_id,region"},
    ),
    (make_event_json(quantity='"3.7"'), {"verdict": "bad_quantity"}),
    (make_event_json(quantity="null"), {"verdict": "bad_quantity", "missing": None}),
    (
        make_event_json(unit_price='"NaN"', order_status='"LOST"'),
        {"verdict": "bad_price"},
    ),
    (make_event_json(quantity="0.5"), {"verdict": "nonpositive_quantity"}),
    (make_event_json(order_status='"placed"'), {"verdict": "bad_status"}),
    (make_event_json(event_timestamp='"2026"'), {"verdict": "bad_timestamp"}),
]

GOOD = make_csv_record()
BAD_STATUS_AND_PRICE = GOOD.replace("PLACED", "LOST").replace("9.50", "free")
FILE_CASES = [
    (make_csv_file(), {"verdict": "accepted", "rows_loaded": 0}),
    (
        make_csv_file(GOOD, "", GOOD + ",extra"),
        {"verdict": "accepted", "rows_loaded": 2},
    ),
    (b"\xe9", {"verdict": "bad_encoding"}),
    (b"", {"verdict": "no_header"}),
    (HEADER.replace("region", "Region")[1:].encode(), {"missing": "order_id,region"}),
    (make_csv_file(GOOD[:21]), {"verdict": "bad_created_at", "record_no": 2}),
    (
        make_csv_file(
            GOOD, "", BAD_STATUS_AND_PRICE, GOOD, make_csv_record(quantity="x")
        ),
        {"verdict": "bad_status", "record_no": 3, "rows_loaded": 0},
    ),
]


def uploads(spark, *contents: bytes):
    rows = [
        {"object_id": object_id, "object_name": "raw/uploads/a", "content": content}
        for object_id, content in enumerate(contents)
    ]
    return create_df(spark, rows, BUCKET_OBJECT_SCHEMA)


def test_event_validation_and_type_coercion(spark):
    messages = [
        {"message_id": n, "payload": payload.encode()}
        for n, (payload, _) in enumerate(EVENT_CASES)
    ]
    results = to_dicts(
        judge_events(create_df(spark, messages, MESSAGE_SCHEMA)).orderBy("message_id")
    )
    for row, (payload, expected) in zip(results, EVENT_CASES, strict=True):
        assert pick(row, *expected) == expected, payload[:300]


def test_file_validation(spark):
    objects_df = uploads(spark, *(content for content, _ in FILE_CASES))
    results = to_dicts(validate_files(objects_df).orderBy("object_id"))
    for row, (content, expected) in zip(results, FILE_CASES, strict=True):
        assert pick(row, *expected) == expected, content


def test_csv_columns_are_mapped_by_per_file_header(spark):
    objects_df = uploads(
        spark, b'order_id,region\r\nA,"x, ""y""\nz"\r\nB', b"region,order_id\n,C\n"
    )
    assert values(
        read_csv_by_header(objects_df), "order_id", "record_no", "region"
    ) == [
        ("A", 2, 'x, "y"\nz'),
        ("B", 3, None),
        ("C", 2, ""),
    ]


def test_snapshot_falls_back_to_older_version_when_latest_is_invalid(spark):
    rows = [
        staged("A", region=" \tNorth\t "),
        staged("A", updated_at=at(days=1), unit_price=Decimal("-0.01")),
        staged("", order_status="LOST", unit_price=Decimal(0)),
        staged(None),
        staged("B", quantity=None),
    ]
    staged_df = stage_snapshot(create_df(spark, rows, SOURCE_ORDER_SCHEMA))
    assert values(staged_df, "order_id", "region") == [
        ("", "North"),
        ("A", "\tNorth\t"),
    ]


def test_merge_prefers_ingest_time_over_update_time_and_deduplicates_null_ids(spark):
    stale_row = staged("A", source="batch", ingested_at=at(days=9))
    null_id_row = staged(None, quantity=2)
    rows = [stale_row, staged("A", updated_at=at(days=5)), null_id_row, staged(None)]
    assert_same_rows(
        latest_by_ingest(create_df(spark, rows, STAGED_ORDER_SCHEMA)),
        [stale_row, null_id_row],
    )


def test_incremental_merge_matches_full_merge(spark, awkward_dir):
    rows = plain.read_staged_rows(awkward_dir)
    first_df, second_df = (
        create_df(spark, batch, STAGED_ORDER_SCHEMA)
        for batch in (rows[900:], rows[:1200])
    )
    merged_df = latest_by_ingest(
        latest_by_ingest(first_df).union(second_df.repartition(7))
    )
    assert_same_rows(merged_df, plain.merge_orders(rows))


def test_customer_with_only_cancelled_order_is_in_fact_table_but_not_dimension(spark):
    orders_df = create_df(
        spark, [staged("A", order_status="CANCELLED")], STAGED_ORDER_SCHEMA
    )
    assert star.fact_orders(orders_df).count() == 1
    assert star.dim_customer(sales.customer_lifetime_value(orders_df)).isEmpty()


def test_top_products_breaks_ties_by_lowest_product_id(spark):
    products = [None, *"abcdefghijk"]
    orders_df = create_df(
        spark, [staged(product_id=product) for product in products], STAGED_ORDER_SCHEMA
    )
    assert (
        values(sales.top_products_by_revenue(orders_df), "product_id") == products[:10]
    )
