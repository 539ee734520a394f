"""Render and parse the chat template: ``### <role>:``, a newline, the text, ``</turn>`` and a newline.

Delimiters inside a text or role are backslash-escaped to prevent template injection.
"""

from __future__ import annotations

import re

TURN_END = "</turn>\n"

_ESCAPE_PATTERN = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_HEADER_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*):\n", re.DOTALL)


def escape(text: str) -> str:
    """Backslash-escape each backslash, each ``#`` that follows another ``#``, and the slash in ``</turn>``."""
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`. Also works on a concatenation of escaped texts."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (header, body, footer) tuple."""
    return "### {}:\n".format(escape(role).replace(":", r"\:")), escape(text), TURN_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) pairs."""
    *turns, trailing_text = formatted.split(TURN_END)
    headers = [_HEADER_PATTERN.match(turn) for turn in turns]
    if trailing_text or not all(headers):
        raise ValueError("The text does not follow the chat template")
    return [
        (unescape(header[1]), unescape(turn[header.end() :]))
        for header, turn in zip(headers, turns)
    ]
