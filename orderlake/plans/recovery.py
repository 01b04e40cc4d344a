"""Replay and backfill of events that the streaming pipeline rejected or never received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderlake.functions.rules import ascii_upper, is_non_empty, strip_blanks
from orderlake.lanes.events import (
    is_valid,
    judge_events,
    extract_line_payloads,
    stage_events,
    filter_valid_events,
)
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import top_n_per_key
from orderlake.session import checkpoint_to_storage
from orderlake.sinks.tables import Step, Table

# Event ids are not used for deduplication because an export may have regenerated them.
EVENT_DEDUP_KEYS = ["order_id", "order_status", "updated_at"]

_REPLAY_JOB_NAME = "replay_rejected_events"


def backfill_missing_events(
    lines: DataFrame, messages: DataFrame, staging: Table, clock: Column | None = None
) -> DataFrame:
    """Stage the events in the exported ``lines`` that never arrived as a valid message.

    Returns the backfilled events, deduplicated to the first line containing each. Events already
    in ``staging`` are skipped, so reruns are idempotent.
    """
    exported = filter_valid_events(extract_line_payloads(lines)).filter(
        is_non_empty("order_id")
    )
    deduplicated = top_n_per_key(
        exported.drop("payload", "verdict", "missing", "sent_status"),
        EVENT_DEDUP_KEYS,
        ["file_name", "line_no"],
        1,
    )
    received_keys = filter_valid_events(messages).select(*EVENT_DEDUP_KEYS)
    existing_keys = received_keys.union(
        staging.read().select(*EVENT_DEDUP_KEYS)
    ).distinct()
    recovered = checkpoint_to_storage(
        deduplicated.drop("position").join(existing_keys, EVENT_DEDUP_KEYS, "anti")
    )
    staging.append(stage_events(recovered, clock))
    return recovered


def repair_statuses(dead_letters: DataFrame) -> DataFrame:
    """Return the distinct dead letters that are valid after trimming and uppercasing the status."""
    bad_status_df = dead_letters.filter(col("verdict") == "bad_status")
    messages = bad_status_df.select("message_id", "publish_time", "payload").distinct()
    validated_df = judge_events(
        messages, repair_status=lambda status: ascii_upper(strip_blanks(status))
    )
    return validated_df.filter(is_valid()).drop("payload", "verdict", "missing")


def replay_rejected_events(
    dead_letters: Table, staging: Table, journal: Table, clock: Column | None = None
) -> DataFrame:
    """Move the dead letters recovered by :func:`repair_statuses` to staging, and return them.

    They are written to ``journal`` first. The next run uses it to finish an interrupted replay, so
    no event is staged twice or lost between the two tables.
    """

    def apply_journal(step: Step) -> DataFrame:
        recovered = journal.read()
        staging.append(stage_events(recovered, clock), step)
        message_ids = recovered.select("message_id")
        dead_letters.rewrite(
            lambda df: lookup_join(df, message_ids, message_ids.columns, "anti"),
            step=step,
        )
        return recovered

    last_step = journal.last_step(_REPLAY_JOB_NAME)
    if last_step and not dead_letters.has(last_step):
        apply_journal(last_step)
    step = journal.next_step(_REPLAY_JOB_NAME)
    journal.replace(repair_statuses(dead_letters.read()), step)
    return apply_journal(step)
