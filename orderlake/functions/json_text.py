"""Strict JSON parsing.

Spark's built-in parser handles nearly every payload in the JVM, but it has size and depth limits
and converts some numbers to doubles. Payloads that it rejects or may have altered fall back to a
Python parser, which has no such limits and preserves numeric literals.
"""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)

from orderlake.functions.json_members import (
    STRING_PREFIX,
    read_members,
    to_variant_text,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_SENTINEL = secrets.token_hex(8)
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Matches Spark's formatting of nested values, infinite or fractional numbers, and negative zero.
_REFORMATTED_VALUE_PATTERN = r'(?m)^(?:[\[{"]|-?\d++\.\d|0$)'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def with_members(
    df: DataFrame,
    text: Column,
    member_types: Mapping[str, str],
    required_keys: Sequence[str],
) -> DataFrame:
    """Add the parsed ``members`` struct and ``absent``, a sorted array of missing required keys.

    ``member_types`` maps keys to ``string`` or ``variant``. For ``string``, JSON strings are decoded
    and other values are kept as JSON text. Duplicate keys use the last value, and a key with a null
    value counts as present. The struct is null unless ``text`` is exactly one JSON object.
    """
    fields_ddl = ", ".join(f"`{key}`: {dtype}" for key, dtype in member_types.items())
    variant_keys = [key for key, dtype in member_types.items() if dtype == "variant"]
    native, exact = col("members"), col("_exact")
    fallback_conditions = [
        native.isNull(),
        concat_ws(
            "\n", *(native[key] for key in member_types if key not in variant_keys)
        ).rlike(_REFORMATTED_VALUE_PATTERN),
        *(has_type(native[key], "DOUBLE") for key in variant_keys),
    ]

    def get_exact_member(key: str) -> Column:
        non_string = try_parse_json(exact[key]) if key in variant_keys else exact[key]
        string = substr(exact[key], lit(2)).cast(member_types[key])
        return (
            when(exact[key].startswith(STRING_PREFIX), string)
            .otherwise(non_string)
            .alias(key)
        )

    # Listing the keys reparses the payload, so only do it when a required member is null.
    has_nulls = (
        greatest(*(native[key].isNull() for key in required_keys)) & native.isNotNull()
    )
    present_keys = when(exact.isNotNull(), map_keys(exact)).when(
        has_nulls, json_object_keys(text)
    )
    reparsed = struct(
        *map(get_exact_member, member_types), native["seal"].alias("seal")
    )
    output_columns = {
        "members": when(exact.isNotNull(), reparsed).otherwise(native),
        "absent": array_except(lit(sorted(required_keys)), present_keys),
    }
    return (
        df.withColumn(
            "members", _parse_single_object(text, f"struct<{fields_ddl}, seal: string>")
        )
        .withColumn(
            "_exact",
            _parse_members_exact(
                when(greatest(*fallback_conditions), text), variant_keys
            ),
        )
        .withColumns(output_columns)
        .drop("_exact")
    )


def has_type(value: Column, type_name: str) -> Column:
    """Check whether a variant holds the given Spark type."""
    return schema_of_variant(value) == type_name


def with_member_types(df: DataFrame, text: Column) -> DataFrame:
    """Add ``shape``, an array with the ``(key_name, value_type)`` of each member.

    Duplicate keys use the last value. The array is null unless ``text`` is exactly one JSON object.
    """

    def infer_types(members: Column, string_prefix: str, key_start: int) -> Column:
        def describe_member(member: Column) -> Column:
            first_char = substring(member["value"], 1, 1)
            value_type = (
                when(first_char == string_prefix, "string")
                .when(first_char.isNull(), "null")
                .when(first_char == "{", "object")
                .when(first_char == "[", "array")
                .when(first_char.isin("t", "f"), "boolean")
                .otherwise("number")
            )
            key_name = substr(member["key"], lit(key_start))
            return struct(key_name.alias("key_name"), value_type.alias("value_type"))

        return transform(map_entries(members), describe_member)

    # Prefix every string with "s" so that a value's first character identifies its type.
    prefixed = regexp_replace(text, _STRING_TOKEN_PATTERN, '"s$1')
    native = _evaluate_once(
        prefixed, lambda document: _parse_single_object(document, "map<string, string>")
    )
    return (
        df.withColumn("shape", infer_types(native, "s", 2))
        .withColumn("_exact", _parse_members_exact(when(col("shape").isNull(), text)))
        .withColumn(
            "shape", coalesce("shape", infer_types(col("_exact"), STRING_PREFIX, 1))
        )
        .drop("_exact")
    )


def _parse_members_exact(text: Column, variant_keys: Collection[str] = ()) -> Column:
    """Parse to a map with :func:`read_members`, making ``variant_keys`` values variant-safe."""

    @arrow_udf("map<string, string>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        objects = [
            None if payload is None else read_members(payload)
            for payload in texts.to_pylist()
        ]
        for members in filter(None, objects):
            members.update(
                {
                    key: to_variant_text(members[key])
                    for key in variant_keys
                    if members.get(key)
                }
            )
        return pa.array(objects, pa.map_(pa.string(), pa.string()))

    return parse_batch(text)


def _parse_single_object(text: Column, object_type: str) -> Column:
    """Parse a single JSON object, rejecting trailing content.

    Spark stops reading after the first JSON value. To detect trailing content, the text is wrapped
    in an array between two random sentinels that a producer cannot guess. The array has the
    expected structure only if the text is exactly one value.
    """
    sentinel = f'{{"seal":"{_SENTINEL}"}}'
    document = concat(lit(f'{{"items":[{sentinel},'), text, lit(f",{sentinel}]}}"))

    def unwrap(parsed: Column) -> Column:
        first, item, last = (get(parsed["items"], index) for index in range(3))
        has_sentinels = (first["seal"] == _SENTINEL) & (last["seal"] == _SENTINEL)
        return when(parsed["malformed"].isNull() & has_sentinels, item)

    schema = f"items array<{object_type}>, malformed string"
    return _evaluate_once(from_json(document, schema, _STRICT_JSON_OPTIONS), unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
