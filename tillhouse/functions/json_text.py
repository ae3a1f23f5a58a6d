"""Extract JSON values as raw text, since parsing would lose precision on long numbers."""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")
_LINE_BREAKS = re.compile("[\n\r]\\s*|([\x85  ])")


def element_lines(body: str, field: str) -> list[str]:
    """Return each element of the array ``field`` in a well-formed object as one line of JSON.

    If the key is duplicated, the last array is used.
    """
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)

    def read_value(start: int) -> tuple[object, str, int]:
        value, end = decoder.raw_decode(body, start)
        return value, body[start:end], _SEPARATOR_PATTERN.match(body, end).end()

    elements = []
    pos = _SEPARATOR_PATTERN.match(body, body.index("{") + 1).end()
    while body[pos] != "}":
        key, _, pos = read_value(pos)
        if key != field or body[pos] != "[":
            *_, pos = read_value(pos)
            continue
        elements = []
        pos = _SEPARATOR_PATTERN.match(body, pos + 1).end()
        while body[pos] != "]":
            _, raw_json, pos = read_value(pos)
            elements.append(_LINE_BREAKS.sub(_replace_line_break, raw_json))
        pos = _SEPARATOR_PATTERN.match(body, pos + 1).end()
    return elements


def _replace_line_break(match: re.Match) -> str:
    """Remove line breaks between tokens and escape Unicode ones, which only occur in strings."""
    return f"\\u{ord(match[1]):04x}" if match[1] else ""
