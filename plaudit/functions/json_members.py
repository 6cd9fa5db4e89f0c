"""Fallback parser for the few JSON lines that Spark rejects or would parse with a loss of precision.

Spark's parser limits nesting depth and number length, and reads scientific notation as doubles. Neither should
affect whether a record is valid, so this module splits such lines into their top-level members without those limits.
"""

import json
import re
from collections.abc import Iterator

TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<atom>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        |(?P<mark>[\[\]{}:,]))""",
    re.VERBOSE,
)
NUMBER = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?)0*([0-9]+))?")
VALUE = {"string", "atom", "[", "{"}
CLOSING = {"[": "]", "{": "}"}


def members(line: str) -> list[tuple[str, str]] | None:
    """Return (key, JSON text) for each member, or None if the line is not exactly one object with unique keys."""
    try:
        pairs = [
            (json.loads(key).encode(errors="replace").decode(), _normalise_number(text))
            for key, text in _scan(line)
        ]
    except ValueError:
        return None
    return pairs if len(dict(pairs)) == len(pairs) else None


def _scan(line: str) -> Iterator[tuple[str, str]]:
    bracket_stack = []
    expected = {"{"}
    position = 0
    key = ""
    value_start = 0
    while expected:
        match = TOKEN.match(line, position)
        if (
            not match
            or (token_type := match["mark"] or match.lastgroup) not in expected
        ):
            raise ValueError(f"not JSON at {position}")
        position = match.end()
        is_top_level = len(bracket_stack) == 1
        if token_type in CLOSING:
            bracket_stack.append(CLOSING[token_type])
            expected = {bracket_stack[-1]} | (
                VALUE if token_type == "[" else {"string"}
            )
        elif token_type == ",":
            expected = VALUE if bracket_stack[-1] == "]" else {"string"}
        elif token_type == ":":
            expected = VALUE
            value_start = position if is_top_level else value_start
        elif token_type == "string" and "atom" not in expected:
            expected = {":"}
            key = match["string"] if is_top_level else key
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            if len(bracket_stack) == 1:
                yield key, line[value_start:position].lstrip()
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    if line[position:].strip(" \t\r\n"):
        raise ValueError("something follows the object")


def _normalise_number(text: str) -> str:
    """Rewrite a number so that Spark parses it as a double only if it is not a whole number that fits in 64 bits."""
    if not (match := NUMBER.fullmatch(text)):
        return text
    sign, integer_part, fraction, exponent_sign, exponent = match.groups("")
    if not (fraction or exponent) and len(integer_part) <= 38:
        return text
    significand = (integer_part + fraction).rstrip("0")
    # Truncating the exponent to 15 digits is safe: no line has enough digits to offset an exponent that large.
    trailing_zeros = (
        int(exponent_sign + (exponent[:15] or "0"))
        + len(integer_part)
        - len(significand)
    )
    if not (significand := significand.lstrip("0")):
        return "0.0"
    if 0 <= trailing_zeros <= 19 - len(significand):
        return f"{sign}{significand}{'0' * trailing_zeros}.0"
    return f"{sign}0.{significand[:30]}e{max(-999, min(999, trailing_zeros + len(significand)))}"
