import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.plans.events import (
    EventPipeline,
    dead_letter_table,
    ingest_events,
    publish_event_files,
)
from orderlake.plans.recovery import backfill_missing_events, replay_rejected_events
from orderlake.schema import EVENT_FILE_SCHEMA, MESSAGE_SCHEMA, STAGED_ORDER_SCHEMA
from orderlake.sinks.serving import ServingTable
from orderlake.sinks.tables import Step, Table
from orderlake.sources.event_files import split_lines
from orderlake.sources.subscription import read_event_stream
from orderlake.warehouse.layers import staging_table
from tests.support.awkward import make_event_json
from tests.support.faults import SimulatedJobFailure
from tests.support.rows import at, create_df, staged, values, write_parquet


def make_message(message_id: int, order_id: str, **fields: str) -> dict:
    payload = make_event_json(order_id=f'"{order_id}"', **fields).encode()
    return {
        "message_id": message_id,
        "publish_time": at(hours=message_id),
        "payload": payload,
    }


def create_lines_df(spark, *lines: str):
    return split_lines(
        create_df(
            spark, [{"file_name": "f", "content": "\n".join(lines)}], EVENT_FILE_SCHEMA
        )
    )


@pytest.fixture
def lane(spark, tmp_path) -> EventPipeline:
    return EventPipeline(
        staging_table(spark, f"{tmp_path}/staging"),
        dead_letter_table(spark, f"{tmp_path}/dead_letters"),
        ServingTable(spark, f"{tmp_path}/serving"),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Publish messages to the subscription, then run the pipeline until the backlog is processed."""

    def run(
        pipeline: EventPipeline,
        *messages: dict,
        source: str = "parquet",
        checkpoint: str = "ck",
    ):
        if messages:
            write_parquet(
                tmp_path / "in" / f"{messages[0]['message_id']}",
                list(messages),
                MESSAGE_SCHEMA,
            )
        stream_df = read_event_stream(spark, source, {"path": f"{tmp_path}/in"})
        ingest_events(
            stream_df, pipeline, f"{tmp_path}/{checkpoint}"
        ).awaitTermination()

    return run


def test_restart_appends_only_new_messages(spark, lane, deliver):
    lane.staging.append(create_df(spark, [staged("OLD")], STAGED_ORDER_SCHEMA))
    invalid_message = make_message(2, "B", quantity="0")
    deliver(lane, make_message(1, "A"), make_message(1, "A"), invalid_message)
    deliver(lane)
    deliver(lane, make_message(3, "C"))
    assert values(lane.staging.read(), "order_id") == ["A", "A", "C", "OLD"]
    assert values(lane.dead_letters.read(), "payload", "verdict") == [
        (invalid_message["payload"], "nonpositive_quantity")
    ]


@pytest.mark.parametrize("output", ["staging", "dead_letters", "serving"])
def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    lane, deliver, stop_before_commit, output
):
    table = lane.serving.table if output == "serving" else getattr(lane, output)
    stop_before_commit(table.ensure())
    with pytest.raises(StreamingQueryException):
        deliver(lane, make_message(1, "A"), make_message(2, "B", quantity="0"))
    deliver(lane)
    assert values(lane.staging.read(), "order_id") == ["A"]
    assert values(lane.serving.read(), "order_id") == ["A"]
    assert values(lane.dead_letters.read(), "message_id") == [2]


def test_ingests_file_with_old_modification_time(lane, deliver, tmp_path):
    deliver(lane, make_message(1, "A"))
    restored_path = write_parquet(
        tmp_path / "in" / "restored", [make_message(2, "B")], MESSAGE_SCHEMA
    )
    os.utime(restored_path, (1e9, 1e9))
    deliver(lane)
    assert values(lane.staging.read(), "order_id") == ["A", "B"]


def test_new_checkpoint_is_not_treated_as_batch_replay(lane, deliver):
    deliver(lane, make_message(1, "A"))
    deliver(lane, checkpoint="another")
    assert values(lane.staging.read(), "order_id") == ["A", "A"]


def test_fail_on_invalid_raises_and_stages_nothing(lane, deliver):
    strict_pipeline = replace(lane, fail_on_invalid=True)
    with pytest.raises(
        StreamingQueryException, match="message 2 is invalid: bad_price"
    ):
        deliver(
            strict_pipeline, make_message(1, "A"), make_message(2, "B", unit_price="[]")
        )
    assert lane.staging.read().isEmpty()


def test_late_and_backfilled_rows_do_not_overwrite_newer_serving_rows(
    spark, lane, deliver
):
    deliver(lane, make_message(5, "NEW", unit_price="-3.75"))
    deliver(lane, make_message(4, "LATE"))
    older_rows = [staged("OLD"), staged("X", customer_id="C2")]
    lane.serving.backfill(create_df(spark, older_rows, STAGED_ORDER_SCHEMA))
    assert values(lane.serving.read(), "order_id") == ["NEW", "X"]
    result_df = lane.serving.lookup("C1", date(2025, 3, 1))
    assert values(result_df, "row_key", "order_total") == [("C1#2025-03-01", "-7.50")]


def test_serving_backfill_writes_only_changes_and_later_messages_take_precedence(
    spark, lane, deliver
):
    def backfill(order_id: str, days: int) -> list[str]:
        row = staged(order_id, ingested_at=at(days=days))
        lane.serving.backfill(create_df(spark, [row], STAGED_ORDER_SCHEMA))
        return values(lane.serving.read(), "order_id")

    assert backfill("STAGED", 1) == backfill("STAGED", 1) == ["STAGED"]
    assert lane.serving.table.version() == 1
    deliver(lane, make_message(5, "PUBLISHED BEFORE THAT LOAD"))
    assert backfill("STAGED", 1) == ["PUBLISHED BEFORE THAT LOAD"]
    assert backfill("WHILE SERVING WAS OFF", 50_000) == ["WHILE SERVING WAS OFF"]
    deliver(lane, make_message(6, "NEWER"))
    assert values(lane.serving.read(), "order_id") == ["NEWER"]


def test_ingests_events_from_text_source(lane, deliver, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "events.jsonl").write_text(f"{make_event_json()}\nnot json\n")
    deliver(lane, source="text")
    assert values(lane.staging.read(), "order_id") == ["A"]
    assert values(lane.dead_letters.read(), "verdict") == ["bad_json"]


def test_prevalidated_lines_are_published_to_pipeline(spark, lane, deliver, tmp_path):
    lines_df = create_lines_df(
        spark, make_event_json(), "", "{", make_event_json(unit_price='"free"')
    )
    publish_result = publish_event_files(lines_df, f"{tmp_path}/in")
    assert publish_result.published_count() == 2
    assert values(publish_result.skipped(), "file_name", "line_no", "verdict") == [
        ("f", 3, "bad_json")
    ]
    deliver(lane)
    assert values(lane.staging.read(), "order_id") == ["A"]
    assert values(lane.dead_letters.read(), "verdict") == ["bad_price"]


def test_event_backfill_is_idempotent(spark, lane):
    lines_df = create_lines_df(
        spark,
        make_event_json(),
        make_event_json(order_id='"LOST"'),
        make_event_json(order_id='"LOST"'),
    )
    received_df = create_df(spark, [make_message(1, "A")], MESSAGE_SCHEMA)
    assert values(
        backfill_missing_events(lines_df, received_df, lane.staging), "line_no"
    ) == [2]
    assert backfill_missing_events(lines_df, received_df, lane.staging).isEmpty()
    assert values(lane.staging.read(), "order_id", "source") == [("LOST", "streaming")]


@pytest.mark.parametrize("output", ["staging", "dead_letters"])
def test_interrupted_replay_stages_each_event_exactly_once(
    spark, lane, tmp_path, stop_before_commit, output
):
    repairable_message = make_message(1, "A", order_status='" placed"')
    messages = [
        repairable_message,
        repairable_message,
        make_message(2, "B", order_status='"LOST"'),
    ]
    replace(lane, serving=None).fan_out(
        create_df(spark, messages, MESSAGE_SCHEMA), Step("load", 0)
    )
    tables = (lane.dead_letters, lane.staging, Table(spark, f"{tmp_path}/journal"))

    stop_before_commit(getattr(lane, output))
    with pytest.raises(SimulatedJobFailure):
        replay_rejected_events(*tables)
    assert replay_rejected_events(*tables).isEmpty()

    assert values(lane.staging.read(), "order_id", "order_status") == [("A", "PLACED")]
    assert values(lane.dead_letters.read(), "message_id") == [2]
