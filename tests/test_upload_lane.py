import itertools
import os
from pathlib import Path

import pytest

from orderlake.lanes.uploads import validate_files, read_csv_by_header
from orderlake.plans.uploads import (
    FILE_VERDICT_SCHEMA,
    UploadPipeline,
    quarantine_uploads,
)
from orderlake.queries.ingest import load_notified_uploads
from orderlake.schema import BUCKET_OBJECT_SCHEMA, NOTIFICATION_SCHEMA
from orderlake.sinks.quarantine import get_files_pending_removal
from orderlake.sinks.tables import Table
from orderlake.sources.bucket import FolderBucket, ObjectLog
from orderlake.sources.subscription import stream_parquet
from orderlake.warehouse.layers import upload_staging_table
from orderlake.warehouse.merge import latest_by_ingest
from tests.support import plain
from tests.support.awkward import (
    make_edge_case_csv_files,
    make_csv_file,
    make_csv_record,
)
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import assert_same_rows, at, stored_rows, values, write_parquet

# Synthetic CSV file whose second record is intentionally invalid.
INVALID_CSV_FILE = make_csv_file(
    make_csv_record("GOOD"), make_csv_record("BAD", quantity="-3")
)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the bucket"


@pytest.fixture
def send(root):
    mtimes = itertools.count(1_750_000_000)

    def write_file(name: str, content: bytes) -> None:
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (next(mtimes),) * 2)

    return write_file


@pytest.fixture
def lane(spark, tmp_path, root) -> UploadPipeline:
    staging = upload_staging_table(spark, f"{tmp_path}/staging")
    return UploadPipeline(
        FolderBucket(str(root)), staging, f"{tmp_path}/lane", str(root)
    )


def test_validates_all_files_under_upload_prefix_and_ignores_others(lane, send, root):
    names = ["_hidden", ".dot", "a/b/c/é [1]%20.txt", "plain.csv.gz"]
    for name in names:
        send(f"raw/uploads/{name}", make_csv_file(make_csv_record(name)))
    send("raw/uploads/a/empty", b"")
    send("raw/uploads/a/faulty.csv", INVALID_CSV_FILE)
    send("raw/uploads_old/other.csv", make_csv_file(make_csv_record("ELSEWHERE")))

    validation_df = lane.ingest()

    assert values(lane.staging.read(), "order_id") == sorted(names)
    assert values(validation_df, "verdict", "record_no", "rows_loaded") == [
        *[("accepted", None, 1)] * 4,
        ("no_header", None, 0),
        ("nonpositive_quantity", 3, 0),
    ]
    rejected_files = {
        path.name: path.read_bytes() for path in (root / "raw/rejected").iterdir()
    }
    assert rejected_files == {"empty": b"", "faulty.csv": INVALID_CSV_FILE}


def test_loads_overwritten_files_and_skips_processed_files(spark, lane, send):
    send("raw/uploads/good.csv", make_csv_file(make_csv_record("A")))
    send("raw/uploads/fixed.csv", INVALID_CSV_FILE)
    send("raw/uploads/owed.csv", INVALID_CSV_FILE)
    lane.ingest()
    send("raw/uploads/fixed.csv", make_csv_file(make_csv_record("B")))

    assert values(lane.ingest(), "object_name") == ["raw/uploads/fixed.csv"]
    assert values(lane.staging.read(), "order_id") == ["A", "B"]
    pending_removal_df = get_files_pending_removal(
        lane.bucket.listing(spark), lane.ledger.read()
    )
    assert values(pending_removal_df, "object_name") == ["raw/uploads/owed.csv"]


def test_ingest_without_new_files_is_noop(lane, send):
    send("raw/uploads/a.csv", make_csv_file(make_csv_record("A")))
    lane.ingest()
    versions = [table.version() for table in (lane.staging, lane.ledger, lane.records)]
    assert lane.ingest().isEmpty()
    assert [
        table.version() for table in (lane.staging, lane.ledger, lane.records)
    ] == versions


def test_notifications_trigger_ingest_including_late_arriving_objects(
    spark, lane, tmp_path
):
    lane.bucket = ObjectLog(f"{tmp_path}/log")
    for object_id, day in enumerate([5, 1]):
        log_entry = {
            "object_id": object_id,
            "object_name": "raw/uploads/a",
            "finalized_at": at(days=day),
        }
        log_entry["content"] = make_csv_file(make_csv_record(f"DAY {day}"))
        write_parquet(
            tmp_path / "log" / str(object_id), [log_entry], BUCKET_OBJECT_SCHEMA
        )
        lane.start(lane.bucket.notifications(spark)).awaitTermination()
    assert values(lane.staging.read(), "order_id") == ["DAY 1", "DAY 5"]


def test_empty_bucket_loads_no_rows(lane):
    assert lane.ingest().isEmpty()
    assert lane.staging.read().isEmpty()


def test_transient_storage_error_is_retried(lane, send, stop_before_commit):
    send("raw/uploads/a.csv", make_csv_file(make_csv_record("A")))
    stop_before_commit(lane.staging.ensure(), OSError)
    assert values(lane.ingest(), "verdict") == ["accepted"]
    assert values(lane.staging.read(), "order_id") == ["A"]


@pytest.mark.parametrize("output", ["staging", "ledger"])
def test_interrupted_ingest_resumes_without_duplicates(
    lane, send, stop_before_commit, output
):
    send("raw/uploads/daily.csv", make_csv_file(make_csv_record("MONDAY")))
    stop_before_commit(getattr(lane, output).ensure())
    with pytest.raises(SimulatedJobFailure):
        lane.ingest()
    send("raw/uploads/daily.csv", make_csv_file(make_csv_record("TUESDAY")))

    assert values(lane.ingest(), "verdict") == ["accepted", "accepted"]
    assert values(lane.staging.read(), "order_id") == ["MONDAY", "TUESDAY"]


def test_merge_prefers_later_record_and_later_file(lane, send):
    earlier_file = make_csv_file(
        make_csv_record("A", "9"), make_csv_record("A", "1"), make_csv_record("B", "9")
    )
    send("raw/uploads/z", earlier_file)
    send("raw/uploads/a", make_csv_file(make_csv_record("B", "1")))
    lane.ingest()
    latest_df = latest_by_ingest(lane.staging.read())
    assert values(latest_df, "order_id", "quantity") == [("A", 1), ("B", 1)]


def test_correction_supersedes_last_record_of_large_file_in_same_batch(
    lane, send, root
):
    send("raw/uploads/old", make_csv_file(make_csv_record("OLD")))
    os.utime(root / "raw/uploads/old", (1e9, 1e9))
    send(
        "raw/uploads/long",
        make_csv_file(*[make_csv_record("FILLER")] * 2000, make_csv_record("A", "9")),
    )
    send("raw/uploads/fix", make_csv_file(make_csv_record("A", "1")))
    lane.ingest()
    assert values(
        latest_by_ingest(lane.staging.read()).filter("order_id = 'A'"), "quantity"
    ) == [1]
    assert lane.staging.read().select("ingested_at").distinct().count() == 2003


@pytest.mark.parametrize("part_bytes", [7, 200])
def test_chunked_read_matches_whole_file_records_and_validation(
    spark, send, root, part_bytes
):
    multiline_record = make_csv_record('"a\r\n""b"",\n' + "c\n" * 150 + '"')
    contents = [
        content for content in make_edge_case_csv_files() if len(content) < 5000
    ] + [
        make_csv_file(*[make_csv_record(), multiline_record, ""] * 5),
        make_csv_file(*[make_csv_record()] * 9, make_csv_record(quantity="0")),
        make_csv_file(*[make_csv_record()] * 9) + b"\xe9",
    ]
    for index, content in enumerate(contents):
        send(f"raw/uploads/{index}", content)
    whole_files_df, chunks_df = (
        FolderBucket(str(root), size).uploads(spark) for size in (10**6, part_bytes)
    )
    assert chunks_df.count() > whole_files_df.count() == len(contents)
    assert_same_rows(read_csv_by_header(chunks_df), read_csv_by_header(whole_files_df))
    assert_same_rows(validate_files(chunks_df), validate_files(whole_files_df))


def test_rejects_only_file_with_oversized_record(lane, send, root, monkeypatch):
    monkeypatch.setattr("orderlake.sources.csv_parts.MAX_RECORD_BYTES", 1000)
    unclosed_quote_file = make_csv_file('"never closed', *[make_csv_record()] * 100)
    send("raw/uploads/endless", unclosed_quote_file)
    send("raw/uploads/good", make_csv_file(*[make_csv_record()] * 100))
    lane.bucket = FolderBucket(str(root), part_bytes=500)
    results = values(lane.ingest(), "verdict", "rows_loaded")
    assert results == [("accepted", 100), ("oversized_record", 0)]
    assert (root / "raw/rejected/endless").read_bytes() == unclosed_quote_file


def test_only_notified_files_are_processed(spark, lane, send, tmp_path, monkeypatch):
    monkeypatch.delattr(FolderBucket, "listing")
    for name in ("raw/uploads/told", "raw/uploads/untold", "elsewhere"):
        send(name, make_csv_file(make_csv_record(name)))
    notified_names = ["raw/uploads/told", "raw/uploads/gone", "elsewhere"]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for delivery in range(2):
        notifications = [
            {"object_id": n, "object_name": name}
            for n, name in enumerate(notified_names)
        ]
        write_parquet(
            tmp_path / "news" / str(delivery), notifications * 2, NOTIFICATION_SCHEMA
        )
        paths_before = set(checkpoint_dir.iterdir())
        lane.start(
            stream_parquet(spark, f"{tmp_path}/news", NOTIFICATION_SCHEMA)
        ).awaitTermination()
        assert set(checkpoint_dir.iterdir()) == paths_before
    assert values(lane.staging.read(), "order_id") == ["raw/uploads/told"]
    assert values(lane.outcomes(), "outcome", "rows_inserted") == [
        ("ignored", 0),
        ("inserted", 1),
    ]


def test_reports_outcome_for_every_notification(spark, awkward_dir):
    ignored_outcome = {
        "outcome": "ignored",
        "verdict": None,
        "rows_inserted": 0,
        "amount": 0,
    }
    objects = stored_rows(awkward_dir, "bucket_objects")
    expected = {row["object_id"]: row | ignored_outcome for row in objects}
    for file in plain.uploads(awkward_dir):
        expected[file["object_id"]] = file | {
            "outcome": "inserted" if file["verdict"] == "accepted" else "rejected",
            "rows_inserted": len(file["orders"]),
            "amount": sum(order["order_total"] for order in file["orders"]),
        }
    assert_same_rows(load_notified_uploads(spark, awkward_dir), expected.values())


def test_interrupted_quarantine_resumes_and_keeps_latest_file_per_name(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    bucket = ObjectLog(f"{awkward_dir}/bucket_objects.parquet")
    ledger = Table(spark, f"{tmp_path}/ledger", FILE_VERDICT_SCHEMA)
    stop_before_commit(ledger)
    with pytest.raises(SimulatedJobFailure):
        quarantine_uploads(bucket, ledger, str(tmp_path))

    report_df = quarantine_uploads(bucket, ledger, str(tmp_path))

    contents = {
        file["object_id"]: file["content"] for file in plain.uploads(awkward_dir)
    }
    quarantined_contents = [
        path.read_bytes() for path in (tmp_path / "raw/rejected").iterdir()
    ]
    assert sorted(quarantined_contents) == sorted(
        contents[object_id] for object_id in values(report_df, "object_id")
    )
    rejected_files = [
        file for file in plain.uploads(awkward_dir) if file["verdict"] != "accepted"
    ]
    assert sum(values(report_df, "files_moved")) == len(rejected_files)
