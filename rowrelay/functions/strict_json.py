"""SQL fragments that parse JSON more strictly than ``from_json`` alone.

These are SQL strings rather than ``Column`` objects because an envelope needs them for dozens of fields, and
sending one SQL string to the JVM is much faster than making hundreds of individual calls.
"""

from __future__ import annotations

from rowrelay.functions.clock import MAX_MILLIS, MIN_MILLIS

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_AND_ZONE = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
_DAY_MILLIS = 86_400_000

# Data type -> (ISO-8601 pattern, SQL function that converts an epoch value, valid epoch range).
_TIME_FORMATS = {
    "timestamp": (
        f"{_DATE}T{_TIME_AND_ZONE}",
        "timestamp_millis",
        (MIN_MILLIS, MAX_MILLIS),
    ),
    "date": (
        _DATE,
        "date_from_unix_date",
        (MIN_MILLIS // _DAY_MILLIS, MAX_MILLIS // _DAY_MILLIS),
    ),
}


def decode_utf8(binary: str) -> str:
    """Return SQL that decodes bytes to a string, or null if they are not valid UTF-8.

    Only valid UTF-8 round-trips through a Java string, and checking that is faster than ``is_valid_utf8``.
    """
    decoded = f"CAST({binary} AS STRING)"
    return f"IF(format_string('%s', {decoded}) = {decoded}, {decoded}, NULL)"


def parse_object(text: str, value_type: str) -> str:
    """Return SQL that parses text as a struct or map; null unless it is one JSON object matching ``value_type``."""
    return _parse(
        text, value_type, condition="frame._error IS NULL", result="frame.items[0]"
    )


def parse_object_permissive(text: str, value_type: str) -> str:
    """Return SQL that parses text into ``struct(value, mistyped)``; null unless it is exactly one JSON object.

    Fields that don't match ``value_type`` are null in ``value``, and ``mistyped`` flags any such mismatch.
    """
    return _parse(
        text,
        value_type,
        condition=f"frame._error IS NULL OR try_parse_json({text}) IS NOT NULL",
        result="struct(frame.items[0] AS value, frame._error IS NOT NULL AS mistyped)",
    )


def _parse(text: str, value_type: str, condition: str, result: str) -> str:
    """Return SQL that parses text inside a wrapper document (``frame``) to reject trailing content.

    Spark stops reading after the first JSON value, so it would accept ``{"a":1} junk``. The parser only reaches the
    wrapper's trailing fields if the text is one complete value or closes the wrapper's array itself. To rule out the
    latter, text containing ``]`` is also parsed as an object field, where an array continuation is a syntax error.
    ``_error`` is set for both syntax errors and type mismatches.
    """
    injection_guard = f"""NOT contains(text, ']') OR json_object_keys(concat('{{"it":', text, '}}')) = array('it')"""
    wrapped = f"""concat('{{"items":[', IF({injection_guard}, text, NULL), ',null],"closed":true}}')"""
    wrapped = f"transform(array({text}), text -> {wrapped})[0]"
    parsed = f"from_json({wrapped}, 'items array<{value_type}>, closed boolean, _error string', {_OPTIONS})"
    is_wrapper_valid = "frame.closed AND size(frame.items) = 2 AND frame.items[0] IS NOT NULL AND frame.items[1] IS NULL"
    return f"transform(array({parsed}), frame -> IF({is_wrapper_valid} AND ({condition}), {result}, NULL))[0]"


def is_mistyped(document: str, field_name: str, field_type: str) -> str:
    """Return SQL that checks whether a JSON field, or any value nested in it, fails to parse as the given type."""
    return f"from_json({document}, '{field_name} {field_type}, _error string', {_OPTIONS})._error IS NOT NULL"


def is_time(text: str, data_type: str, document: str, path: str) -> str:
    """Return SQL that checks whether ``text``, the value at ``path``, is a valid ``timestamp`` or ``date``.

    Accepts valid ISO-8601 values (timestamps need a time zone) and unquoted epoch milliseconds or days.
    The result is null if ``text`` is null.
    """
    pattern, _, (min_epoch, max_epoch) = _TIME_FORMATS[data_type]
    in_range = f"(try_cast({text} AS BIGINT) >= {min_epoch} AND try_cast({text} AS BIGINT) <= {max_epoch}) IS TRUE"
    is_epoch_number = f"{in_range} AND {_is_unquoted(text, document, path)}"
    is_castable = f"try_cast({text} AS {data_type}) IS NOT NULL"
    return rf"CASE WHEN {text} RLIKE r'^{pattern}\z' THEN {is_castable} WHEN {text} IS NOT NULL THEN {is_epoch_number} END"


def parse_temporal(text: str, data_type: str) -> str:
    """Return SQL that parses text accepted by `is_time` as a ``timestamp`` or ``date``.

    Invalid text yields an unspecified value, never an error, as Spark may evaluate this before the validation filter.
    """
    _, from_epoch, (_, max_epoch) = _TIME_FORMATS[data_type]
    return (
        f"CASE WHEN locate('-', {text}) > 1 THEN try_cast({text} AS {data_type}) "
        f"WHEN length({text}) <= {len(str(max_epoch))} THEN {from_epoch}(try_cast({text} AS BIGINT)) END"
    )


def extract_bigint(document: str, path: str) -> str:
    """Return SQL that extracts the value at ``path`` as a bigint; null unless it is all digits, quoted or not."""
    return rf"try_cast(regexp_extract(get_json_object({document}, '$.{path}'), r'^\d+\z', 0) AS BIGINT)"


def _is_unquoted(digits: str, document: str, path: str) -> str:
    """Return SQL that checks whether ``digits``, the value at ``path``, is a JSON integer rather than a string.

    A substring search avoids a second parse when the document contains neither the quoted digits nor any escapes.
    """
    has_no_quoted_match = rf"""NOT contains({document}, concat({digits}, '"')) AND NOT contains({document}, '\\')"""
    is_integer = f"schema_of_variant(try_variant_get(try_parse_json({document}), '$.{path}')) = 'BIGINT'"
    return f"({has_no_quoted_match} OR {is_integer})"


def json_object_to_map(object_text: str) -> str:
    """Return SQL that maps each field name of a JSON object to its JSON-encoded value, for `map_to_json_object`.

    Strings are read from a variant, which preserves their quotes. All other values are read from a string map,
    because a variant would serialise ``1.0`` as ``1``.
    """
    return (
        f"map_zip_with(from_json({object_text}, 'map<string,string>'), "
        f"from_json({object_text}, 'map<string,variant>'), (name, plain, typed) -> "
        "CASE WHEN plain IS NULL THEN 'null' WHEN schema_of_variant(typed) = 'STRING' THEN to_json(typed) "
        "ELSE plain END)"
    )


def map_to_json_object(field_map: str) -> str:
    """Return SQL that serialises a map produced by `json_object_to_map` back to a JSON object."""
    pairs = f"transform(map_entries({field_map}), e -> concat(to_json(CAST(e.key AS VARIANT)), ':', e.value))"
    return f"concat('{{', array_join({pairs}, ','), '}}')"
