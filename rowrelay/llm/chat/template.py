"""The chat template: each turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.

Escaping inserts a backslash after each ``<`` that is followed by ``|`` or a backslash. Escaped text cannot contain
control tokens, even for untrusted input, and all other text is unchanged.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    instr,
    left,
    length,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
# The first line feed terminates the role, so line feeds within a role must be escaped.
_ESCAPED_LINE_FEED = "<\\n"


def format_turn_header(role: Column) -> Column:
    escaped_role = _replace_all(escape_text(role), [("\n", _ESCAPED_LINE_FEED)])
    return concat(lit(TURN_START), escaped_role, lit("\n"))


def escape_text(text: Column) -> Column:
    return _replace_all(coalesce(text, lit("")), _TEXT_ESCAPES)


def unescape_text(text: Column) -> Column:
    return _replace_all(text, [(_ESCAPED_LINE_FEED, "\n"), ("<\\", "<")])


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role_end = instr(turn, "\n")
        text = substr(turn, role_end + 1, length(turn) - role_end - len(TURN_END))
        return struct(
            unescape_text(left(turn, role_end - 1)).alias("role"),
            unescape_text(text).alias("text"),
        )

    turns = F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of the ``start, end`` spans, concatenated without a separator.

    Spans are sliced from UTF-32 because locating a character offset in UTF-8 requires a scan from the start.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(encoded, 4 * span.start + 1, 4 * (span.end - span.start))
        return unescape_text(
            decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    encoded_once = array(encode(formatted, "UTF-32"))
    return array_join(
        transform(
            encoded_once,
            lambda encoded: transform(spans, lambda s: extract_span(encoded, s)),
        )[0],
        "",
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )
