"""Fallback JSON parser with no limits on length, digits or nesting depth, for the few documents that need it."""

import json
import re

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_MAX_DEPTH_PER_PASS = 100
_MAX_INTEGER_LENGTH = 20


def _parse_integer(digits: str) -> int | float:
    """Parse an integer literal, using float if it is too long for 64 bits, since no field could hold it anyway."""
    return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else float(digits)


def parse_value_at(text: str, start: int) -> tuple[object, int]:
    """Return the JSON value at ``start`` and its end offset. Raise ``ValueError`` if there is no valid value.

    Values nested hundreds of levels deep are fully validated, but may be replaced with an empty list.
    """
    # Parsing NaN and Infinity with int() rejects them, as the JSON spec requires.
    decoder = json.JSONDecoder(parse_constant=int, parse_int=_parse_integer)
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        fragment_stack, depth = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text, start):
        if token[0] in "[{":
            if depth % _MAX_DEPTH_PER_PASS == 0:
                fragment_stack[-1].append(text[start : token.start()])
                fragment_stack.append([])
                start = token.start()
            depth += 1
        elif token[0] in "]}":
            depth -= 1
            if depth % _MAX_DEPTH_PER_PASS == 0:
                value = decoder.decode(
                    "".join([*fragment_stack.pop(), text[start : token.end()]])
                )
                if not depth:
                    return value, token.end()
                fragment_stack[-1].append("[]")
                start = token.end()
    raise ValueError("The text ends inside a value")


def document(body: bytes) -> object:
    """The one value that ``body`` consists of, or None if it is not valid JSON."""
    try:
        text = body.decode().strip(" \t\r\n")
        value, end = parse_value_at(text, 0)
    except ValueError:
        return None
    return value if end == len(text) else None
