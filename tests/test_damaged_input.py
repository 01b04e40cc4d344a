"""Fuzz tests: results on randomly corrupted synthetic events and files match Python's parsers."""

import csv
import io
import random

from pyspark.sql.functions import col, transform

from orderlake.functions.csv_text import (
    parse_header,
    split_fields,
    split_records,
    unquote,
)
from orderlake.functions.json_members import read_members
from orderlake.lanes.events import is_valid, judge_events
from orderlake.lanes.uploads import (
    aggregate_file_verdicts,
    validate_records,
    stage_uploads,
)
from orderlake.schema import (
    BUCKET_OBJECT_SCHEMA,
    MESSAGE_SCHEMA,
    SOURCE_COLUMNS,
    STRING,
    nullable_schema,
)
from tests.support import plain
from tests.support.awkward import make_csv_record, make_event_json
from tests.support.rows import assert_same_rows, at, to_dicts, write_parquet

NUM_FUZZ_CASES = 20_000
FUZZ_TOKENS = [
    *'{}[]",:\\/ \t\r\n\x0b\x00+-.eE0123456789TZé\xa0',
    "null",
    "true",
    '""',
    "\\u00",
]


def corrupt_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(1, 2)):
        offset = rng.randint(0, len(text))
        text = (
            text[:offset]
            + rng.choice([*FUZZ_TOKENS, "", ""])
            + text[offset + rng.randint(0, 1) :]
        )
    return text


def test_fuzzed_event_validation_matches_reference(spark, tmp_path):
    rng = random.Random(11)
    seed_events = [
        make_event_json(),
        make_event_json(
            quantity='" +12"', unit_price="1.25e1", extra='{"a":[1,null,{"b":"\\n"}]}'
        ),
        make_event_json(
            quantity="3.5",
            unit_price='"-0.125"',
            event_timestamp='"2024-02-29 23:59-05:30"',
        ),
    ]
    payloads = [
        corrupt_text(rng, rng.choice(seed_events)).encode()
        for _ in range(NUM_FUZZ_CASES)
    ]
    expected = [
        {"message_id": message_id, "payload": payload}
        | plain.validate_event(plain.parse_json_object(payload))
        for message_id, payload in enumerate(payloads)
    ]
    events_df = judge_events(
        spark.read.parquet(write_parquet(tmp_path / "in", expected, MESSAGE_SCHEMA))
    )
    assert_same_rows(
        events_df.select("message_id", "payload", "verdict", "missing"), expected
    )
    valid_df = events_df.filter(is_valid()).drop("publish_time", "sent_status")
    assert_same_rows(valid_df, (row for row in expected if row["verdict"] == "valid"))


def test_fallback_json_parser_accepts_same_objects_as_stdlib():
    rng = random.Random(14)
    for _ in range(NUM_FUZZ_CASES):
        text = corrupt_text(
            rng, '{"a":[1,{"b":[],"c":{}},"x"], "d":-0.5e3,"e":{"f":null}}'
        )
        actual = read_members(text)
        expected = plain.parse_json_object(text.encode())
        assert (actual and list(actual)) == (expected and list(expected)), text


def test_fuzzed_upload_validation_matches_reference(spark, tmp_path):
    rng = random.Random(12)
    files = []
    for object_id in range(NUM_FUZZ_CASES):
        fields = make_csv_record().split(",")
        index = rng.randrange(len(fields))
        fields[index] = corrupt_text(rng, fields[index])
        buffer = io.StringIO()
        csv.writer(buffer).writerows([SOURCE_COLUMNS, fields])
        content = buffer.getvalue().encode()
        upload = {
            "object_id": object_id,
            "object_name": "raw/uploads/a",
            "finalized_at": at(),
        }
        files.append(upload | {"content": content} | plain.validate_file(content))

    records_df = validate_records(
        spark.read.parquet(write_parquet(tmp_path / "b", files, BUCKET_OBJECT_SCHEMA))
    )
    verdicts_df = aggregate_file_verdicts(records_df)
    assert_same_rows(verdicts_df.select("object_id", "verdict"), files)
    staged_df = stage_uploads(records_df, verdicts_df).drop("ingested_at")
    assert_same_rows(staged_df, (order for file in files for order in file["orders"]))


def test_csv_parser_matches_stdlib_on_random_quotes_and_delimiters(spark, tmp_path):
    def parse_fields(line):
        return transform(split_fields(line), unquote)

    rng = random.Random(13)
    tokens = ["a", "é", " ", ",", '"', '"', "\n", "\r\n"]
    input_rows = [
        {"text": "".join(rng.choices(tokens, k=rng.randint(0, 14)))}
        for _ in range(NUM_FUZZ_CASES)
    ]
    text_col = col("text")
    parsed_df = spark.read.parquet(
        write_parquet(tmp_path / "in", input_rows, nullable_schema(text=STRING))
    ).select(
        text_col,
        parse_header(text_col).alias("header"),
        transform(split_records(text_col), parse_fields).alias("records"),
    )
    for row in to_dicts(parsed_df):
        lines = list(csv.reader(io.StringIO(row["text"], newline=""))) or [[]]
        assert row["header"] == (lines[0] or None), row["text"]
        assert row["records"] == [line for line in lines if line], row["text"]
