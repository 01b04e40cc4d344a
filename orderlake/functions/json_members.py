"""Parse the members of a JSON object of any size and depth, preserving numeric literals.

Python's built-in decoder is recursive, so it would only replace Spark's depth limit with its own.
"""

import json
import re
from decimal import ROUND_DOWN, Context, Decimal

STRING_PREFIX = '"'

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = re.compile(
    rf"(?P<string>{_STRING_PATTERN})|(?P<scalar>{_NUMBER_PATTERN}|true|false|null)|[^ \t\n\r]"
)

_VALUE_STARTS = ("string", "scalar", "{", "[")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VARIANT_DIGITS = 38
_VARIANT_PLACES = 12


def read_members(text: str) -> dict[str, str | None] | None:
    """Return the last value for each key, or None unless the text is exactly one strict JSON object.

    Strings are decoded and prefixed with :data:`STRING_PREFIX`. Other non-null values are returned
    as compact JSON text.
    """
    members = {}
    member_tokens = []
    bracket_stack = []
    expected = ("{",)
    for token in _TOKEN_PATTERN.finditer(text):
        kind = token.lastgroup or token[0]
        if kind not in expected:
            return None
        if len(bracket_stack) == 1 and kind in (",", "}"):
            if member_tokens:
                members[_decode_string(member_tokens[0])] = _tokens_to_value(
                    member_tokens[2:]
                )
            member_tokens = []
        elif bracket_stack:
            member_tokens.append(token[0])

        if kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
            expected = ("string", "}") if kind == "{" else (*_VALUE_STARTS, "]")
        elif kind in (":", ","):
            expected = (
                ("string",)
                if (kind, bracket_stack[-1]) == (",", "}")
                else _VALUE_STARTS
            )
        elif kind == "string" and "scalar" not in expected:
            expected = (":",)
        else:
            if kind == bracket_stack[-1]:
                bracket_stack.pop()
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
    return None if expected else members


def to_variant_text(value: str) -> str:
    """Normalize a value to fit a variant exactly, without affecting truncation or price rounding."""
    if value[0] in _CLOSING_BRACKETS:
        return value[0] + _CLOSING_BRACKETS[value[0]]
    if not re.fullmatch(_NUMBER_PATTERN, value):
        return value
    magnitude = abs(float(value))
    if (
        not 10**-_VARIANT_PLACES
        < magnitude
        < 10 ** (_VARIANT_DIGITS - _VARIANT_PLACES - 1)
    ):
        return "0" if magnitude < 1 else "1e300"
    context = Context(prec=_VARIANT_DIGITS, rounding=ROUND_DOWN)
    return f"{context.quantize(Decimal(value), Decimal(10) ** -_VARIANT_PLACES):f}"


def _tokens_to_value(tokens: list[str]) -> str | None:
    if tokens[0].startswith('"'):
        return STRING_PREFIX + _decode_string(tokens[0])
    return None if tokens == ["null"] else "".join(tokens)


def _decode_string(token: str) -> str:
    """Decode a JSON string, replacing unpaired surrogates with ``?`` to match the JVM."""
    return json.loads(token).encode(errors="replace").decode()
