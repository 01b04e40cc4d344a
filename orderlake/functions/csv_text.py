"""Parse RFC 4180 CSV text into arrays.

Spark's CSV reader assumes one column order for all files and does not distinguish empty fields from
missing ones, so uploads are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
# A quote escapes line breaks only at the start of a field; elsewhere it is a literal character.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'


def parse_header(text: Column) -> Column:
    """Return the fields of a file's first record, or null if the file or first line is empty."""
    first_line = concat(substring_index(text, "\n", 1), lit("\n"))
    header = regexp_substr(
        when(first_line.contains('"'), text).otherwise(first_line),
        lit(f"^{RECORD_PATTERN}"),
    )
    return transform(split_fields(header), unquote)


def split_records(text: Column) -> Column:
    """Split a file into records, skipping empty lines and preserving quoted line breaks."""
    quote_aware = regexp_extract_all(text, lit(RECORD_PATTERN), 0)
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return when(text.contains('"'), quote_aware).otherwise(array_remove(lines, ""))


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    field_pattern = lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)")
    quote_aware = regexp_extract_all(concat(lit(","), record), field_pattern)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, leaving any text after the closing quote unchanged."""
    unquoted = regexp_replace(substr(field, lit(2)), '(?s)"("|.*)', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)


def last_column_index(header: Column, name: Column) -> Column:
    """Return the last zero-based index of ``name`` in ``header``, or null if it is absent."""
    return size(header) - nullif(array_position(reverse(header), name), lit(0)).cast(
        "int"
    )
