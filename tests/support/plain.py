"""Pure-Python reference implementation of the ingestion rules, used to verify the Spark jobs."""

import csv
import io
import json
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal
from functools import cache

from orderlake.schema import (
    REQUIRED_EVENT_FIELDS,
    SOURCE_COLUMNS,
    STAGED_COLUMNS,
    STATUSES,
)
from tests.support.rows import group_rows, pick, stored_rows

_DECIMAL_CONTEXT = Context(
    prec=200, rounding=ROUND_HALF_UP, Emin=MIN_EMIN, Emax=MAX_EMAX
)
_STRING_COLUMNS = ("order_id", "customer_id", "product_id", "order_status", "region")
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
)


def max_by(rows: Iterable[dict], *order_by: str) -> dict:
    return max(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in order_by]
    )


def text(value) -> str | None:
    return (
        value if isinstance(value, str | None) else json.dumps(value, separators=",:")
    )


def integer(value) -> int | None:
    if isinstance(value, str):
        value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value.strip()) else None
    is_number = isinstance(value, int | Decimal)
    return int(value) if is_number and -(2**63) - 1 < value < 2**63 else None


def price(value) -> Decimal | None:
    if isinstance(value, str):
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        value = Decimal(value) if re.fullmatch(pattern, value.strip()) else None
    return (
        _round_or_none(Decimal(value), 6) if isinstance(value, int | Decimal) else None
    )


def total(quantity: int | None, unit_price: Decimal | None) -> Decimal | None:
    if quantity is None or unit_price is None:
        return None
    return _round_or_none(_DECIMAL_CONTEXT.multiply(quantity, unit_price), 2)


def parse_timestamp(value) -> datetime | None:
    if not (
        isinstance(value, str) and re.fullmatch(_ISO_TIMESTAMP_PATTERN, value, re.ASCII)
    ):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_json_object(payload: bytes) -> dict | None:
    try:
        value = json.loads(payload.decode(), parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def validate_event(event: dict | None, check_price: bool = True) -> dict:
    if event is None:
        return {"verdict": "bad_json", "missing": None}
    if missing := _format_missing_fields(REQUIRED_EVENT_FIELDS, event):
        return {"verdict": "missing_keys", "missing": missing}
    event_time = event["event_timestamp"]
    order = _to_staged_row(
        event | {"created_at": event_time, "updated_at": event_time}, "streaming"
    )
    if order["quantity"] is None:
        verdict = "bad_quantity"
    elif check_price and order["order_total"] is None:
        verdict = "bad_price"
    elif order["quantity"] <= 0:
        verdict = "nonpositive_quantity"
    elif event["order_status"] not in STATUSES:
        verdict = "bad_status"
    else:
        verdict = "valid" if order["updated_at"] else "bad_timestamp"
    return order | {"verdict": verdict, "missing": None}


def validate_file(content: bytes) -> dict:
    """Validate a CSV file and return its verdict, raw ``records``, ``faults`` and ``orders`` to stage."""
    result = {
        "missing": None,
        "record_no": None,
        "records": [],
        "faults": [],
        "orders": [],
    }
    try:
        header, *lines = list(
            csv.reader(io.StringIO(content.decode(), newline=""))
        ) or [[]]
    except UnicodeDecodeError:
        return result | {"verdict": "bad_encoding"}
    if not header:
        return result | {"verdict": "no_header"}
    result["header"] = header
    for record_no, fields in enumerate(filter(None, lines), 2):
        row = dict(zip(header, [*fields, *[None] * len(header)], strict=False))
        result["records"].append(
            {name: row.get(name) for name in SOURCE_COLUMNS} | {"record_no": record_no}
        )
    if missing := _format_missing_fields(SOURCE_COLUMNS, header):
        return result | {"verdict": "missing_columns", "missing": missing}
    if errors := [
        error for record in result["records"] for error in _validate_record(record)
    ]:
        return result | errors[0] | {"verdict": errors[0]["fault"], "faults": errors}
    orders = [record | _to_staged_row(record, "upload") for record in result["records"]]
    return result | {"verdict": "accepted", "orders": orders}


@cache
def messages(data_dir: str) -> list[dict]:
    rows = stored_rows(data_dir, "order_messages")
    decoded = (row | {"members": parse_json_object(row["payload"])} for row in rows)
    return [row | validate_event(row["members"]) for row in decoded]


def valid_events(data_dir: str) -> list[dict]:
    valid_rows = (row for row in messages(data_dir) if row["verdict"] == "valid")
    return [row | {"ingested_at": row["publish_time"]} for row in valid_rows]


def event_lines(data_dir: str, check_price: bool) -> list[dict]:
    return [
        {"file_name": file["file_name"], "line_no": line_no, "payload": line.strip()}
        | validate_event(parse_json_object(line.strip()), check_price)
        for file in stored_rows(data_dir, "event_files")
        for line_no, line in enumerate(file["content"].encode().splitlines(), 1)
        if line.strip()
    ]


@cache
def uploads(data_dir: str) -> list[dict]:
    rows = stored_rows(data_dir, "bucket_objects")
    upload_rows = (row for row in rows if row["object_name"].startswith("raw/uploads/"))
    files = (row | validate_file(row["content"]) for row in upload_rows)
    return [file | {"rows_loaded": len(file["orders"])} for file in files]


def uploaded_orders(data_dir: str) -> list[dict]:
    return [
        order
        | {
            "ingested_at": file["finalized_at"]
            + timedelta(microseconds=order["record_no"])
        }
        for file in uploads(data_dir)
        for order in file["orders"]
    ]


def read_loadable_rows(data_dir: str) -> list[dict]:
    rows = stored_rows(data_dir, "db_orders")
    non_null_rows = (
        r for r in rows if None not in (r["order_id"], r["quantity"], r["unit_price"])
    )
    return [
        row for row in non_null_rows if row["quantity"] > 0 and row["unit_price"] >= 0
    ]


def snapshot_orders(data_dir: str) -> list[dict]:
    order_by = ("updated_at", "product_id", "quantity", "order_status", *SOURCE_COLUMNS)
    versions = group_rows(read_loadable_rows(data_dir), "order_id").values()
    return [
        row
        | {
            "region": row["region"] and row["region"].strip(" "),
            "order_total": row["quantity"] * row["unit_price"],
            "order_date": row["created_at"] and row["created_at"].date(),
            "source": "batch",
        }
        for row in (max_by(rows, *order_by) for rows in versions)
    ]


def read_staged_rows(data_dir: str) -> list[dict]:
    tables = ("staged_batch", "staged_streaming", "staged_uploads")
    return [row for table in tables for row in stored_rows(data_dir, table)]


def merge_orders(rows: Iterable[dict]) -> list[dict]:
    order_by = ("ingested_at", "updated_at", "product_id", "quantity", "order_status")
    orders = group_rows(rows, "order_id").values()
    return [max_by(versions, *order_by, *STAGED_COLUMNS) for versions in orders]


def get_sales(rows: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in merge_orders(rows)
        if row["order_status"] not in (None, "CANCELLED")
    ]


@cache
def customer_sales(data_dir: str) -> list[dict]:
    return [
        row
        for row in get_sales(read_staged_rows(data_dir))
        if row["customer_id"] and row["order_date"]
    ]


def daily_sales(rows: Iterable[dict]) -> list[dict]:
    return [
        pick(group[0], "order_date", "region")
        | {
            "order_count": len(group),
            "units": sum(row["quantity"] for row in group),
            "revenue": sum(row["order_total"] for row in group),
        }
        for group in group_rows(get_sales(rows), "order_date", "region").values()
    ]


def _round_or_none(value: Decimal, scale: int) -> Decimal | None:
    limit = 10 ** (18 - scale)
    if -limit < value < limit:
        value = _DECIMAL_CONTEXT.quantize(value, Decimal(10) ** -scale) + 0
    return value if -limit < value < limit else None


def _format_missing_fields(required: Sequence[str], present: Iterable[str]) -> str:
    return ",".join(sorted(set(required).difference(present)))


def _to_staged_row(record: dict, source: str) -> dict:
    quantity = integer(record["quantity"])
    unit_price = price(record["unit_price"])
    created_at = parse_timestamp(record["created_at"])
    return {name: text(record[name]) for name in _STRING_COLUMNS} | {
        "quantity": quantity,
        "unit_price": unit_price,
        "order_total": total(quantity, unit_price),
        "created_at": created_at,
        "updated_at": parse_timestamp(record["updated_at"]),
        "order_date": created_at and created_at.date(),
        "source": source,
    }


def _validate_record(record: dict) -> list[dict]:
    order = _to_staged_row(record, "upload")
    has_valid_quantity = (order["quantity"] or 0) > 0
    amount = order["order_total" if has_valid_quantity else "unit_price"]
    checks = [
        ("bad_quantity", "quantity", order["quantity"] is None),
        (
            "nonpositive_quantity",
            "quantity",
            order["quantity"] is not None and not has_valid_quantity,
        ),
        ("bad_status", "order_status", order["order_status"] not in STATUSES),
        ("bad_price", "unit_price", amount is None),
        ("bad_created_at", "created_at", order["created_at"] is None),
        ("bad_updated_at", "updated_at", order["updated_at"] is None),
    ]
    return [
        {
            "record_no": record["record_no"],
            "fault": error_code,
            "field_value": record[column],
        }
        for error_code, column, failed in checks
        if failed
    ]
