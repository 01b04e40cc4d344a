"""Search raw messages and files, including unparseable ones, for given customer ids.

Content is scanned once with an Aho-Corasick automaton built from id prefixes. If there are too many
ids to broadcast, shorter prefixes are used, and a join removes the false positives.
"""

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, substring

from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage

MAX_PATTERNS = 500_000

_PREFIX_BYTES = (64, 16, 12, 10, 8, 6, 4, 2, 1)
_ID_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_MATCHES_TYPE = pa.list_(
    pa.struct({"id": pa.binary(), "mentions": pa.int64(), "first_offset": pa.int64()})
)


def find_mentions(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Explode each item's ``content`` into one row per distinct ``customer_id`` found in it.

    A match must not be adjacent to an ASCII letter, digit or hyphen. ``mentions`` is the match
    count, and ``first_offset`` is the byte offset of the first match. ``content`` is dropped.
    """
    ids = checkpoint_to_storage(
        customers.select("customer_id", col("customer_id").cast("binary").alias("id"))
    )
    automaton = items.sparkSession.sparkContext.broadcast(_build_automaton(ids))

    @arrow_udf("array<struct<id: binary, mentions: long, first_offset: long>>")
    def search(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_find_id_matches(automaton.value, content.as_py()))
                for content in contents
            ],
            _MATCHES_TYPE,
        )

    candidates = items.select(*items.drop("content").columns, inline(search("content")))
    return lookup_join(candidates, ids, ["id"]).drop("id")


def _build_automaton(ids: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton mapping each id prefix (as Latin-1) to its length and its ids' lengths."""
    for prefix_length in _PREFIX_BYTES:
        patterns = ids.select(
            substring("id", 1, prefix_length).alias("start"), F.length("id")
        ).distinct()
        if patterns.count() <= MAX_PATTERNS:
            break
    automaton = ahocorasick.Automaton()
    for prefix, id_lengths in (
        patterns.groupBy("start").agg(collect_list("length(id)")).collect()
    ):
        automaton.add_word(prefix.decode("latin-1"), (len(prefix), id_lengths))
    automaton.make_automaton()
    return automaton


def _find_id_matches(
    automaton: ahocorasick.Automaton, content: bytes | None
) -> Iterator[tuple]:
    if not content or not len(automaton):
        return
    text, matches = content.decode("latin-1"), {}
    for last_index, (prefix_length, id_lengths) in automaton.iter(text):
        start = last_index + 1 - prefix_length
        if start and text[start - 1] in _ID_CHARS:
            continue
        for end in (start + length for length in id_lengths):
            if end <= len(text) and text[end : end + 1] not in _ID_CHARS:
                matches.setdefault(content[start:end], [0, start])[0] += 1
    yield from ((candidate, *stats) for candidate, stats in matches.items())
