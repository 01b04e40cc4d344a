"""Compare the queries over raw input with a row-by-row Python reference implementation."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from orderlake.queries import audits, ingest, live, steps, upkeep
from orderlake.schema import REQUIRED_EVENT_FIELDS, SOURCE_COLUMNS
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    group_rows,
    stored_rows,
    to_dicts,
    values,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def most_common_verdict(verdicts: list[str]) -> str | None:
    return min(
        verdicts, key=lambda verdict: (-verdicts.count(verdict), verdict), default=None
    )


def get_sender(file: dict) -> str | None:
    parts = file["object_name"].split("/")
    return parts[2] if len(parts) > 3 else None


def refused_files(data_dir: str) -> list[dict]:
    return [file for file in plain.uploads(data_dir) if file["verdict"] != "accepted"]


def test_ingest_snapshot(spark, data_dir):
    started_at = datetime.now(UTC)
    staged_df = ingest.ingest_snapshot(spark, data_dir)
    assert_same_rows(staged_df.drop("ingested_at"), plain.snapshot_orders(data_dir))
    (ingested_at,) = set(values(staged_df, "ingested_at"))
    assert started_at <= ingested_at <= datetime.now(UTC)


def test_validate_events(spark, data_dir):
    assert_same_rows(ingest.validate_events(spark, data_dir), plain.messages(data_dir))


def test_decode_events(spark, data_dir):
    expected = []
    for message in plain.messages(data_dir):
        fields = dict.fromkeys(REQUIRED_EVENT_FIELDS) | (message["members"] or {})
        numeric_parsers = {"quantity": plain.integer, "unit_price": plain.price}
        expected.append(
            message
            | {
                k: numeric_parsers.get(k, plain.text)(fields[k])
                for k in REQUIRED_EVENT_FIELDS
            }
        )
    assert_same_rows(steps.decode_events(spark, data_dir), expected)


def test_ingest_events(spark, data_dir):
    started_at = datetime.now(UTC)
    staged_df = ingest.ingest_events(spark, data_dir)
    assert_same_rows(staged_df.drop("ingested_at"), plain.valid_events(data_dir))
    assert min(values(staged_df, "ingested_at")) >= started_at


def test_ingest_events_with_serving(spark, data_dir):
    events = (e for e in plain.valid_events(data_dir) if e["customer_id"] is not None)
    customer_day_groups = group_rows(events, "customer_id", "order_date").values()
    expected = (
        latest
        | {
            "row_key": f"{latest['customer_id']}#{latest['order_date']}",
            "order_total": str(latest["order_total"]),
            "status": latest["order_status"],
        }
        for latest in (
            plain.max_by(group, "publish_time", "message_id")
            for group in customer_day_groups
        )
    )
    assert_same_rows(ingest.ingest_events_with_serving(spark, data_dir), expected)


def test_screen_event_files(spark, data_dir):
    lines = plain.event_lines(data_dir, check_price=False)
    expected = (
        line if line["verdict"] == "valid" else line | {"order_id": None}
        for line in lines
    )
    assert_same_rows(ingest.screen_event_files(spark, data_dir), expected)


def test_read_csv_by_header(spark, data_dir):
    expected = (
        file | record for file in plain.uploads(data_dir) for record in file["records"]
    )
    assert_same_rows(ingest.read_csv_by_header(spark, data_dir), expected)


def test_check_headers(spark, data_dir):
    file_errors = ("bad_encoding", "no_header", "missing_columns")
    expected = (
        file
        | {"file_fault": file["verdict"] if file["verdict"] in file_errors else None}
        for file in plain.uploads(data_dir)
    )
    assert_same_rows(steps.check_headers(spark, data_dir), expected)


def test_gate_upload_files(spark, data_dir):
    assert_same_rows(ingest.gate_upload_files(spark, data_dir), plain.uploads(data_dir))


def test_ingest_uploads(spark, data_dir):
    started_at = datetime.now(UTC)
    staged_df = ingest.ingest_uploads(spark, data_dir)
    assert_same_rows(staged_df.drop("ingested_at"), plain.uploaded_orders(data_dir))
    assert min(values(staged_df, "ingested_at")) >= started_at


def test_quarantine_uploads(spark, data_dir):
    quarantined_files = (
        file | {"rejected_name": "raw/rejected/" + file["object_name"].split("/")[-1]}
        for file in refused_files(data_dir)
    )
    expected = []
    for files in group_rows(quarantined_files, "rejected_name").values():
        latest = plain.max_by(files, "finalized_at", "object_id")
        expected.append(
            latest | {"size_bytes": len(latest["content"]), "files_moved": len(files)}
        )
    assert_same_rows(ingest.quarantine_uploads(spark, data_dir), expected)


def test_load_all_lanes_to_sales(spark, data_dir):
    ingestion_metadata = {"ingested_at": ingest.SNAPSHOT_TAKEN_AT}
    rows = [
        *(row | ingestion_metadata for row in plain.snapshot_orders(data_dir)),
        *stored_rows(data_dir, "staged_streaming"),
        *plain.valid_events(data_dir),
        *stored_rows(data_dir, "staged_uploads"),
        *plain.uploaded_orders(data_dir),
    ]
    assert_same_rows(
        ingest.load_all_lanes_to_sales(spark, data_dir), plain.daily_sales(rows)
    )


def test_continuous_run_loads_all_orders_with_consistent_totals(spark, sample_dir):
    report_df = ingest.run_platform_continuously(spark, sample_dir)
    totals = {row["table_name"]: row for row in to_dicts(report_df)}
    source_readers = (plain.snapshot_orders, plain.valid_events, plain.uploaded_orders)
    order_ids = {
        row["order_id"] for reader in source_readers for row in reader(sample_dir)
    }
    assert totals["orders_enriched"]["row_count"] == len(order_ids)
    assert totals["fact_orders"]["row_count"] == len(order_ids)
    for table_name in (
        "daily_sales_by_region",
        "customer_lifetime_value",
        "dim_customer",
    ):
        assert totals[table_name]["amount"] == totals["agg_daily_sales"]["amount"]


def test_lane_row_reconciliation(spark, data_dir):
    def make_expected_row(
        source: str,
        received_count: int,
        valid_rows: list[dict],
        staged_rows: list[dict],
    ) -> dict:
        return {
            "lane": source,
            "received": received_count,
            "refused": received_count - len(valid_rows),
            "superseded": len(valid_rows) - len(staged_rows),
            "staged": len(staged_rows),
            "staged_total": sum(row["order_total"] for row in staged_rows),
        }

    extract_rows = stored_rows(data_dir, "db_orders")
    loadable_rows = plain.read_loadable_rows(data_dir)
    upload_record_count = sum(len(file["records"]) for file in plain.uploads(data_dir))
    events = plain.valid_events(data_dir)
    uploaded_orders = plain.uploaded_orders(data_dir)
    expected = [
        make_expected_row(
            "batch", len(extract_rows), loadable_rows, plain.snapshot_orders(data_dir)
        ),
        make_expected_row("streaming", len(plain.messages(data_dir)), events, events),
        make_expected_row(
            "upload", upload_record_count, uploaded_orders, uploaded_orders
        ),
    ]
    assert_same_rows(audits.lane_row_reconciliation(spark, data_dir), expected)


def test_backfill_missing_events(spark, data_dir):
    key_columns = ("order_id", "order_status", "updated_at")
    received_by_key = group_rows(plain.valid_events(data_dir), *key_columns)
    lines = plain.event_lines(data_dir, check_price=True)
    valid_lines = (
        line for line in lines if line["verdict"] == "valid" and line["order_id"]
    )
    expected = [
        min(duplicates, key=lambda line: (line["file_name"], line["line_no"]))
        for event_key, duplicates in group_rows(valid_lines, *key_columns).items()
        if event_key not in received_by_key
    ]
    assert expected
    assert_same_rows(upkeep.backfill_missing_events(spark, data_dir), expected)


def test_replay_rejected_events(spark, data_dir):
    expected = {}
    for message in plain.messages(data_dir):
        status = (
            message["verdict"] == "bad_status" and message["members"]["order_status"]
        )
        if isinstance(status, str):
            normalized_status = status.encode().strip(b" \t").upper().decode()
            event = plain.validate_event(
                message["members"] | {"order_status": normalized_status}
            )
            if event["verdict"] == "valid":
                expected[message["message_id"]] = (
                    message | event | {"original_status": status}
                )
    assert expected
    assert_same_rows(upkeep.replay_rejected_events(spark, data_dir), expected.values())


def test_event_schema_drift(spark, data_dir):
    parsed_messages = {
        m["message_id"]: m for m in plain.messages(data_dir) if m["members"] is not None
    }
    fields = (
        {
            "key_name": key,
            "value_type": JSON_TYPES[type(value)],
            "time": message["publish_time"],
        }
        for message in parsed_messages.values()
        for key, value in message["members"].items()
    )
    expected = (
        occurrences[0]
        | {
            "messages": len(occurrences),
            "share": len(occurrences) / len(parsed_messages),
            "first_seen": min(field["time"] for field in occurrences),
            "last_seen": max(field["time"] for field in occurrences),
        }
        for occurrences in group_rows(fields, "key_name", "value_type").values()
    )
    assert_same_rows(audits.event_schema_drift(spark, data_dir), expected)


def test_upload_record_errors(spark, data_dir):
    expected = (
        file | error for file in plain.uploads(data_dir) for error in file["faults"]
    )
    assert_same_rows(audits.upload_record_errors(spark, data_dir), expected)


def test_upload_sender_scorecard(spark, data_dir):
    files = []
    for file in plain.uploads(data_dir):
        sender = get_sender(file)
        day = file["finalized_at"].date()
        files.append(
            file | {"sender": sender, "week_start": day - timedelta(day.weekday())}
        )
    expected = []
    for weekly_files in group_rows(files, "sender", "week_start").values():
        errors = [
            file["verdict"] for file in weekly_files if file["verdict"] != "accepted"
        ]
        metrics = {
            "files": len(weekly_files),
            "refused_files": len(errors),
            "refusal_rate": len(errors) / len(weekly_files),
            "rows_loaded": sum(file["rows_loaded"] for file in weekly_files),
            "top_fault": most_common_verdict(errors),
        }
        expected.append(weekly_files[0] | metrics)
    assert_same_rows(audits.upload_sender_scorecard(spark, data_dir), expected)


def test_upload_header_drift(spark, data_dir):
    findings = [
        {
            "sender": get_sender(file),
            "column_name": name,
            "finding": finding,
            "file": file,
        }
        for file in plain.uploads(data_dir)
        if "header" in file
        for name in set(file["header"]).symmetric_difference(SOURCE_COLUMNS)
        for finding in ["missing" if name in SOURCE_COLUMNS else "ignored"]
    ]
    expected = []
    for group in group_rows(findings, "sender", "column_name").values():
        timestamps = [finding["file"]["finalized_at"] for finding in group]
        metrics = {
            "files": len(timestamps),
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        expected.append(group[0] | metrics)
    assert_same_rows(audits.upload_header_drift(spark, data_dir), expected)


def test_refused_upload_followup(spark, data_dir):
    sorted_uploads = sorted(
        plain.uploads(data_dir), key=lambda f: (f["finalized_at"], f["object_id"])
    )
    expected = []
    for attempts in group_rows(sorted_uploads, "object_name").values():
        next_accepted, later_rejections = None, 0
        for file in reversed(attempts):
            if file["verdict"] == "accepted":
                next_accepted, later_rejections = file, 0
                continue
            hours_to_fix = next_accepted and (
                next_accepted["finalized_at"] - file["finalized_at"]
            ) / timedelta(hours=1)
            resolution = {
                "fixed_by": next_accepted and next_accepted["object_id"],
                "hours_to_fix": hours_to_fix,
            }
            expected.append(file | resolution | {"later_refusals": later_rejections})
            later_rejections += 1
    assert_same_rows(audits.refused_upload_followup(spark, data_dir), expected)


def test_stream_current_orders(spark, data_dir):
    events_by_order = group_rows(
        (e for e in plain.valid_events(data_dir) if e["order_id"]), "order_id"
    )
    expected = (
        plain.max_by(events, "updated_at", "publish_time", "message_id")
        | {
            "first_event_at": min(event["updated_at"] for event in events),
            "last_event_at": max(event["updated_at"] for event in events),
            "deliveries": len(events),
        }
        for events in events_by_order.values()
    )
    assert_same_rows(live.stream_current_orders(spark, data_dir), expected)


def test_stream_distinct_events(spark, data_dir):
    earliest_by_key = {}
    events = plain.valid_events(data_dir)
    for event in sorted(events, key=lambda e: (e["publish_time"], e["message_id"])):
        raw_event_id = event["members"].get("event_id")
        event_id = (
            raw_event_id if isinstance(raw_event_id, str) and raw_event_id else None
        )
        expected_row = event | {"event_id": event_id, "event_at": event["updated_at"]}
        earliest_by_key.setdefault(event_id or event["payload"], expected_row)
    assert_same_rows(
        live.stream_distinct_events(spark, data_dir), earliest_by_key.values()
    )


def test_stream_reject_rate(spark, data_dir):
    verdicts_by_hour: dict[datetime, list[str]] = {}
    for message in plain.messages(data_dir):
        hour = message["publish_time"].replace(minute=0, second=0, microsecond=0)
        verdicts_by_hour.setdefault(hour, []).append(message["verdict"])
    expected = []
    for hour, verdicts in verdicts_by_hour.items():
        errors = [verdict for verdict in verdicts if verdict != "valid"]
        expected.append(
            {
                "hour_start": hour,
                "messages": len(verdicts),
                "rejected": len(errors),
                "reject_rate": len(errors) / len(verdicts),
                "top_verdict": most_common_verdict(errors),
                "alert": len(errors) >= 3 and 5 * len(errors) > len(verdicts),
            }
        )
    assert_same_rows(live.stream_reject_rate(spark, data_dir), expected)
