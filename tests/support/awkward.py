"""A small data folder full of ties, nulls, repeats, hot keys and malformed input.

All of it is made up for the tests, and the broken text is broken on purpose.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from orderlake import schema
from tests.support.rows import write_parquet

HEADER = ",".join(schema.SOURCE_COLUMNS)

_FIRST_DAY = datetime(2025, 7, 1, tzinfo=UTC)
_ORDER_IDS = [None, "", " O1", "o1", *(f"O{n}" for n in range(700)), *["HOT"] * 350]
_CUSTOMER_IDS = [
    None,
    "",
    "c1",
    "𝒞",
    "ｃ",
    *(f"C{n}" for n in range(50)),
    *["GUEST"] * 28,
]
_PRODUCT_IDS = [None, "", "GONE", *(f"P{n}" for n in range(16)), *["P0"] * 8]
_REGIONS = [None, "", " \t", "north", " North", "North\t", "ÉST", "ést", "x" * 1200]
_REGIONS += ["North"] * 25 + ["South"] * 10
_STATUSES = [*schema.STATUSES, "PLACED"] * 4 + ["cancelled", "LOST"]
_TIE_BREAKERS = ["customer_id", "region", "order_status", "order_date", "product_id"]
_PRICES = [
    Decimal(text) for text in ("0", "-7.50", "2.675", "10", "10", "19.99", "999999.99")
]
_ERASURE_CUSTOMER_IDS = [None, "", "C1", "C1", "c1", "C2", "𝒞", " C3", "C", '","', "."]
_ERASURE_REQUESTS = [
    {"request_id": number, "customer_id": customer, "requested_at": _FIRST_DAY}
    for number, customer in enumerate(_ERASURE_CUSTOMER_IDS)
]

# JSON values, written as they would stand in a payload.
_JSON_NUMBERS = (
    """1 2 7 3.7 0.5 -0.5 0 -0 -3 1e2 2.5E1 1e-7 1e400 2.675 0.0000005 -0.0000015 -0.004
    123456789012.000001 999999999999.9999995 1e12 9223372036854775807 9223372036854775808 1e19
    99999999999999999999999999999999999999999 true false null [1] {"a":1} "4" "+4" "-4" "007" "3.7"
    ".5" "5." "1e2" "1e-999999999" "1e999999999" "true" "" "NaN" "inf" "1_000" "1,5" "0x10" "1d"
    "٣" "\\t4\\n" "4\\u0020" "+" """.split()
)
_TIMESTAMP_STRINGS = (
    """2025-11-02T05:30:00Z 2025-11-02T05:30 2025-11-02 2025-11-02T23:30:00-05:00
    2025-11-03T00:15+05:30 2025-03-09T02:30:00 2025-11-02T05:30:00.1234567891Z 2025-11-02T05:30Z
    2025-11-02T05:30:00+23:59 2024-02-29T00:00:00.5 1500-01-01 2025-02-29 2025-13-01 0000-01-01
    2025-11-02T24:00:00 2025-11-02T05:60 2025-11-02T05:30:60 2025-11-02T05 2025-11-02Z 2025-1-2 2025
    10:00:00 20251102 2025-11-02t05:30 2025-11-02T05:30z 2025-11-02T05:30:00+0530
    2025-11-02T05:30:00. 2025-11-02T05:30:00+24:00""".split()
)
_TIMESTAMP_STRINGS += ["", "2025-11-02 05:30:00", " 2025-11-02", "2025-11-02\n"]
_JSON_TEXTS = [
    "null",
    '""',
    '" O1"',
    "12",
    "true",
    '["a",1]',
    '{"k":"v"}',
    '"\\u00e9\\n\\"q\\""',
]
_JSON_STATUSES = [
    '"placed"',
    '" Shipped\\t"',
    '"ſhipped"',
    '"PLACED\\n"',
    '"LOST"',
    "null",
    "1",
]


def make_event_json(**members: str | None) -> str:
    """An ordinary event's text. ``members`` are JSON text; ``None`` leaves a key out."""
    ordinary = {
        "order_id": '"A"',
        "customer_id": '"C1"',
        "product_id": '"P1"',
        "quantity": "2",
        "unit_price": "9.5",
        "order_status": '"PLACED"',
        "region": '"North"',
        "event_timestamp": '"2025-03-01T10:00:00Z"',
    }
    pairs = (
        f'"{key}":{value}'
        for key, value in (ordinary | members).items()
        if value is not None
    )
    return "{" + ",".join(pairs) + "}"


def make_csv_record(
    order_id: str = "A", quantity: str = "2", day: str = "2025-03-01"
) -> str:
    return (
        f"{order_id},C1,P1,{quantity},9.50,PLACED,{day}T10:00:00Z,{day}T11:00:00Z,North"
    )


def make_csv_file(*records: str) -> bytes:
    return "\n".join([HEADER, *records, ""]).encode()


def make_edge_case_payloads() -> list[bytes]:
    good = make_event_json()
    texts = [
        *(
            make_event_json(**{key: value})
            for key in ("quantity", "unit_price")
            for value in _JSON_NUMBERS
        ),
        *(
            make_event_json(event_timestamp=json.dumps(time))
            for time in (*_TIMESTAMP_STRINGS, None, 20251102)
        ),
        *(
            make_event_json(**{k: v})
            for k in ("order_id", "customer_id", "event_id")
            for v in _JSON_TEXTS
        ),
        *(make_event_json(order_status=status) for status in _JSON_STATUSES),
        *(make_event_json(**{key: None}) for key in schema.REQUIRED_EVENT_FIELDS),
        make_event_json(order_status='"placed"', event_timestamp='"soon"'),
        make_event_json(unit_price='"free"', quantity="0", order_status='"LOST"'),
        make_event_json(quantity="-9000000000000000000", unit_price="5"),
        make_event_json(
            region=None, order_id=None, nested='{"region":"x"}', Order_ID='"B"'
        ),
        make_event_json(extra='{"a":1,"a":2}', seal='"1"', malformed="1", items="[]"),
        make_event_json(event_id='{"a":1,"a":2}'),
        make_event_json(
            **{"\\u0072egion": '"South"', "": '"\\\\"', "sé": '"{"', "eal": "1.5"}
        ),
        good[:-1] + ',"quantity":"x","quantity":5,"region":null}',
        good[:-1] + ',"quantity":null,"event_id":"e1","event_id":7}',
        *(f" \r\n{good}\t", good.replace(",", " ,\n "), "{}"),
        *(
            "",
            " ",
            "null",
            "5",
            '"text"',
            f"[{good}]",
            good[:-1],
            good[:40],
            f"\ufeff{good}",
        ),
        *(
            good + tail
            for tail in ("x", good, f",{good}", ",", "}", "]}", "\0", "\x0c", "//")
        ),
        *('{}],"items":[' + good, good.replace('"', "'"), good[:-1] + ",}"),
        *(
            make_event_json(note=v)
            for v in ("NaN", "-Infinity", "01", "+1", "1.", '"a\tb"', '"\\x"', "tru")
        ),
        *(make_event_json(region=v) for v in ('"a\nb"', '"\\u12"', "[1,]", "North")),
    ]
    return [
        *(text.encode() for text in texts),
        make_event_json(region='"é"').encode("latin-1"),
    ]


def make_edge_case_csv_files() -> list[bytes]:
    good = make_csv_record()
    fields = good.split(",")

    def with_field(index: int, value: str) -> bytes:
        quoted = '"' + value.replace('"', '""') + '"'
        return make_csv_file(
            good, ",".join([*fields[:index], quoted, *fields[index + 1 :]])
        )

    numbers = [text.strip('"') for text in _JSON_NUMBERS] + [" 4 "]
    return [
        *(with_field(index, number) for index in (3, 4) for number in numbers),
        *(with_field(index, time) for index in (6, 7) for time in _TIMESTAMP_STRINGS),
        *(
            with_field(i, text)
            for i in (0, 5, 8)
            for text in ("", ' a,"b"\r\n\n c', '"', "placed")
        ),
        *(
            b"",
            b"\n" + make_csv_file(good),
            b"\r\n" + make_csv_file(good),
            b" ",
            b'""\n',
            b"a\nb\n",
        ),
        *(
            make_csv_file(),
            HEADER.encode(),
            make_csv_file("", good, "", "", good),
            make_csv_file(good, '""'),
        ),
        *(
            make_csv_file(good, " "),
            make_csv_file(good[:-6]),
            make_csv_file(good[:30]),
            make_csv_file(good + ",x,y"),
        ),
        make_csv_file(good, good).replace(b"\n", b"\r\n\r\n"),
        b"\xef\xbb\xbf" + make_csv_file(good),
        make_csv_file(good).replace(b",", b";"),
        make_csv_file(good).replace(b"North", "Nörth".encode("latin-1")),
        make_csv_file(good)
        .replace(b"region", b"Region")
        .replace(b",quantity", b", quantity"),
        f"{HEADER},quantity\n{good},7\n{good}\n".encode(),
        f"region,{HEADER}\nSouth,{good}".encode(),
        make_csv_file(good, "A,,,x,y,z,,", make_csv_record(quantity="0")),
        make_csv_file(make_csv_record(quantity="-9000000000000000000")),
        make_csv_file(*(make_csv_record(f"L{n}") for n in range(1200))),
        make_csv_file(
            *(
                make_csv_record(f"L{n}", "0" if n in (500, 1100) else "1")
                for n in range(1200)
            )
        ),
    ]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Each table is a folder of several files, so that keys span tasks."""
    rng = random.Random(seed)
    batch = {row["order_id"]: row for row in _generate_staged_rows(rng, 300, "batch")}
    batch.pop(None, None)
    payloads = [
        *make_edge_case_payloads(),
        *(_random_event(rng).encode() for _ in range(400)),
    ]
    tables = {
        "staged_batch": (list(batch.values()), schema.STAGED_ORDER_SCHEMA),
        "staged_streaming": (
            _generate_rows_with_duplicates(rng, 1500, "streaming"),
            schema.STAGED_ORDER_SCHEMA,
        ),
        "staged_uploads": (
            _generate_rows_with_duplicates(rng, 300, "upload"),
            schema.STAGED_ORDER_SCHEMA,
        ),
        "product_catalog": (_generate_catalog(rng), schema.PRODUCT_SCHEMA),
        "erasure_requests": (_ERASURE_REQUESTS, schema.ERASURE_REQUEST_SCHEMA),
        "db_orders": (_generate_source_rows(rng), schema.SOURCE_ORDER_SCHEMA),
        "order_messages": (_generate_messages(rng, payloads), schema.MESSAGE_SCHEMA),
        "event_files": (_generate_event_files(rng, payloads), schema.EVENT_FILE_SCHEMA),
        "bucket_objects": (_generate_bucket_objects(rng), schema.BUCKET_OBJECT_SCHEMA),
    }
    for name, (rows, layout) in tables.items():
        for part in range(3):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet", rows[part::3], layout
            )
    return str(folder)


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [rng.randrange(123), rng.randrange(123), rng.choice([111, 117, 120])]
    )
    return _FIRST_DAY + timedelta(
        days=day, minutes=rng.choice([0, 0, 30, 59, 90, 360, 1439])
    )


def _generate_staged_rows(rng: random.Random, count: int, lane: str) -> list[dict]:
    rows = []
    for _ in range(count):
        quantity = rng.choice([1, 1, 2, 5, 10**6])
        price = rng.choice(_PRICES)
        time = _random_timestamp(rng)
        row = {
            "order_id": rng.choice(_ORDER_IDS),
            "customer_id": rng.choice(_CUSTOMER_IDS),
            "product_id": rng.choice(_PRODUCT_IDS),
            "quantity": quantity,
            "unit_price": price,
            "order_total": round(quantity * price, 2),
            "order_status": rng.choice(_STATUSES),
            "region": rng.choice(_REGIONS),
            "created_at": time,
            "updated_at": time,
            "order_date": (time - timedelta(hours=rng.choice([0, 0, 5]))).date(),
            "source": lane,
            "ingested_at": rng.choice(
                [time, time + timedelta(hours=2), _random_timestamp(rng)]
            ),
        }
        if rows and rng.random() < 0.2:
            other = rng.choice(_TIE_BREAKERS)
            row = rows[-1] | {other: row[other]}
        if lane == "batch" and rng.random() < 0.3:
            row[
                rng.choice(["order_status", "created_at", "updated_at", "order_date"])
            ] = None
        rows.append(row)
    return rows


def _generate_rows_with_duplicates(
    rng: random.Random, count: int, lane: str
) -> list[dict]:
    rows = _generate_staged_rows(rng, count, lane)
    reloaded = [
        row | {"ingested_at": _random_timestamp(rng)}
        for row in rng.choices(rows, k=len(rows) // 10)
    ]
    return rows + reloaded + rng.choices(rows, k=len(rows) // 10)


def _generate_catalog(rng: random.Random) -> list[dict]:
    return [
        {
            "product_id": f"P{n}" if n < 18 else "",
            "product_name": rng.choice([None, f'Thing "{n}"']),
            "category": [None, "", "Tea", "Tools", "Tools"][n % 5],
            "list_price": rng.choice(
                [None, Decimal(0), *[Decimal(10), Decimal("19.99")] * 3]
            ),
        }
        for n in range(19)
    ]


def _generate_source_rows(rng: random.Random) -> list[dict]:
    rows = [
        row
        | {
            "quantity": rng.choice([None, -1, 0, 1, 1, 1, 2, 2**31 - 1]),
            "unit_price": rng.choice([None, *(round(price, 2) for price in _PRICES)]),
            "order_id": rng.choice([row["order_id"]] * 20 + ["𝒪" * 36, "O" * 37]),
        }
        for row in _generate_staged_rows(rng, 600, "batch")
    ]
    return rows + rng.choices(rows, k=40)


def _random_event(rng: random.Random) -> str:
    members = {
        "order_id": rng.choice(_ORDER_IDS[:60] + ["HOT"] * 30),
        "customer_id": rng.choice(_CUSTOMER_IDS),
        "product_id": rng.choice(_PRODUCT_IDS),
        "order_status": rng.choice(_STATUSES),
        "region": rng.choice(_REGIONS),
        "event_timestamp": rng.choice(_TIMESTAMP_STRINGS[:8]),
        "event_id": rng.choice(
            [None, "", f"e{rng.randrange(150)}", f"e{rng.randrange(150)}"]
        ),
    }
    texts = {
        key: json.dumps(value, ensure_ascii=False) for key, value in members.items()
    }
    return make_event_json(**texts, unit_price=str(rng.choice(_PRICES)))


def _generate_messages(rng: random.Random, payloads: list[bytes]) -> list[dict]:
    sent = payloads + rng.choices(payloads, k=80)
    ids = rng.sample(range(-100, 10_000), len(sent))
    messages = [
        {
            "message_id": number,
            "publish_time": _random_timestamp(rng),
            "payload": payload,
        }
        for number, payload in zip(ids, sent, strict=True)
    ]
    return messages + rng.choices(messages, k=80)


def _generate_event_files(rng: random.Random, payloads: list[bytes]) -> list[dict]:
    lines = [payload.decode(errors="ignore") for payload in payloads[:300]]
    lines += [_random_event(rng) for _ in range(200)] + [
        "",
        " \t",
        f"\x0b{make_event_json()}\x0c",
        "\xa0",
    ]
    rng.shuffle(lines)
    ends = ["\n", "\r\n", "\r", "\n\n", "\n\r"]
    ended = ["".join(line + rng.choice(ends) for line in lines[n::4]) for n in range(4)]
    contents = [text + make_event_json() for text in ended]
    return [
        {"file_name": f"exports/{n}.jsonl", "content": content}
        for n, content in enumerate(["", "\n", *contents])
    ]


def _random_csv_file(rng: random.Random) -> bytes:
    text = io.StringIO()
    columns = rng.sample([*schema.SOURCE_COLUMNS, "source"], 10)
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.DictWriter(text, columns, extrasaction="ignore", quoting=quoting)
    writer.writeheader()
    writer.writerows(_generate_staged_rows(rng, rng.randrange(6), "upload"))
    return text.getvalue().encode()


def _generate_bucket_objects(rng: random.Random) -> list[dict]:
    contents = [
        *make_edge_case_csv_files(),
        *(_random_csv_file(rng) for _ in range(30)),
    ]
    folders = ["raw/uploads/" + name for name in ("", "/", "a/", "a/", "a/b/", "É s/")]
    base_names = ["x.csv", "x.csv", "X.csv", "_y", "a b.txt.gz", "", "..", "n" * 300]
    uploads = [
        (rng.choice(folders), content)
        for content in contents + rng.choices(contents, k=25)
    ]
    elsewhere = ("raw/rejected/", "raw/uploads2/", "RAW/uploads/", "old/raw/uploads/")
    placed = uploads + [
        (folder, make_csv_file(make_csv_record())) for folder in elsewhere
    ]
    return [
        {
            "object_id": 5 * 10**12 - number,
            "object_name": folder + rng.choice(base_names),
            "finalized_at": _random_timestamp(rng),
            "content": content,
        }
        for number, (folder, content) in enumerate(placed)
    ]
