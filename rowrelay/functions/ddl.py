"""Parse DDL statements into column-level schema changes.

Statements that create, copy, alter, rename or drop tables are matched by regex. All others, such as index or
view DDL, don't change columns and return null. Unrecognised clauses are marked as unknown rather than inferred.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

# ``verb`` is add, change, drop or unknown. A change gives the column ``name`` a ``new_name``, a ``type`` or both.
# ``place`` is the position: null, ``first`` or ``after <column>``. An ``optional`` edit is a no-op if it doesn't apply.
EDITS_TYPE = "array<struct<verb string, name string, new_name string, type string, place string, optional boolean>>"

_TABLE = r"((?:\w+\.)?\w+)"
_NAME = r"(?!column\b|if (?:not )?exists\b)(\w+)"
_COLUMN_DEFINITION = (
    r"(\w+(?: ?\([^)]*\))?(?: unsigned)?)(?: .*?)??(?: (first|after \w+))?$"
)
_ADD_COLUMN = rf"add (?:column )?(if not exists )?{_NAME} {_COLUMN_DEFINITION}"
_CONSTRAINT = r"(?:add|drop) (?:primary|unique|key|index|constraint|foreign|fulltext|spatial|check|partition)\b"
_TABLE_OPTION = r"(?:engine|algorithm|lock|comment|auto_increment|row_format|rename (?:index|key))\b"
_ALTER_DEFAULT = r"alter (?:column )?\w+ (?:set|drop) default\b"
_COMMENT_OR_STRING = r"(?s)/\*.*?\*/|(?:-- |#)[^\n]*|'(?:[^'\\]++|\\.)*+'"
_QUOTED_PLAIN_NAME = r'([`"])(?!(?:primary|unique|key|index|constraint|foreign|check|partition)\1)(\w+)\1'
_TOP_LEVEL_COMMA = r",(?!(?:[^()]|\([^()]*\))*+\))"


def parse_table_changes(statement: Column) -> Column:
    """Parse a statement into an array of ``table_name, action, based_on, edits``, one per new table version.

    Each version starts from the previous schema of the ``based_on`` table, if any, and applies the edits in
    order. Table names keep their qualifier if the statement includes one.
    """
    return _first_match(
        _normalise_statement(statement),
        {
            rf"create table (?:if not exists )?{_TABLE} \(?like {_TABLE}": _copy_table,
            rf"create table (if not exists )?{_TABLE} ?\((.*)\)": _create_table,
            rf"create table (?:if not exists )?{_TABLE}": _create_from_query,
            rf"alter table {_TABLE} rename (?:to |as )?{_TABLE}$": _rename_table,
            rf"alter (?:online |ignore )*table (?:if exists )?{_TABLE} (.*)": _alter_table,
            r"rename table (.*)": lambda pairs: _match_each_item(
                pairs, {rf"{_TABLE} to {_TABLE}": _rename_table}
            ),
            r"drop table (?:if exists )?(.*)": lambda tables: _match_each_item(
                tables, {_TABLE: _drop_table}
            ),
        },
    )


def _normalise_statement(statement: Column) -> Column:
    """Lowercase, strip comments and string literals, unquote simple identifiers and collapse whitespace."""
    stripped = regexp_replace(
        regexp_replace(lower(statement), _COMMENT_OR_STRING, " "),
        _QUOTED_PLAIN_NAME,
        "$2",
    )
    return btrim(regexp_replace(stripped, r"\s+", " "), lit(" ;"))


def _create_table(if_not_exists: Column, table: Column, definitions: Column) -> Column:
    return _table_version(
        table,
        "create",
        when(if_not_exists != "", table),
        _parse_column_definitions(definitions),
    )


def _create_from_query(table: Column) -> Column:
    return _table_version(table, "create", edits=_unknown_edit())


def _copy_table(table: Column, original: Column) -> Column:
    return _table_version(table, "copy", based_on=original)


def _alter_table(table: Column, clauses: Column) -> Column:
    return _table_version(
        table, "alter", based_on=table, edits=_parse_alter_clauses(clauses)
    )


def _rename_table(old: Column, new: Column) -> Column:
    return concat(_table_version(new, "rename", based_on=old), _drop_table(old))


def _drop_table(table: Column) -> Column:
    return _table_version(table, "drop")


def _table_version(
    table: Column,
    action: str,
    based_on: Column | None = None,
    edits: Column | None = None,
) -> Column:
    edits = _empty_edits() if edits is None else edits
    fields = (
        table.alias("table_name"),
        _text(action, "action"),
        _text(based_on, "based_on"),
        edits.alias("edits"),
    )
    return array(struct(*fields))


def _parse_alter_clauses(clauses: Column) -> Column:
    def change_column(
        name: Column,
        new_name: Column,
        kind: Column | None = None,
        place: Column | None = None,
    ) -> Column:
        return _build_edit("change", name, new_name, kind, place)

    handlers = {
        f"(?:{_CONSTRAINT}|{_TABLE_OPTION}|{_ALTER_DEFAULT})": _empty_edits,
        _ADD_COLUMN: _add,
        r"add(?: column)? ?\((.*)\)$": _parse_column_definitions,
        rf"modify (?:column )?{_NAME} {_COLUMN_DEFINITION}": lambda name, kind, place: change_column(
            name, name, kind, place
        ),
        rf"change (?:column )?{_NAME} (\w+) {_COLUMN_DEFINITION}": change_column,
        r"rename column (\w+) to (\w+)$": change_column,
        rf"drop (?:column )?(if exists )?{_NAME}$": lambda optional, name: _build_edit(
            "drop", name, optional=optional
        ),
        "": _unknown_edit,
    }
    return _match_each_item(clauses, handlers)


def _parse_column_definitions(definitions: Column) -> Column:
    """Parse a list of column definitions into edits, skipping any constraints."""
    return _match_each_item(
        definitions,
        {_CONSTRAINT: _empty_edits, _ADD_COLUMN: _add, "": _unknown_edit},
        prefix="add ",
    )


def _add(optional: Column, name: Column, kind: Column, place: Column) -> Column:
    return _build_edit("add", name, name, kind, place, optional=optional)


def _unknown_edit() -> Column:
    return _build_edit("unknown")


def _build_edit(
    verb: str, *values: Column | None, optional: Column | None = None
) -> Column:
    """Build a single-edit array. ``values`` are the name, new name, type and position; omitted ones are null."""
    fields = [
        _text(value, name)
        for name, value in zip_longest(("name", "new_name", "type", "place"), values)
    ]
    return array(
        struct(
            _text(verb, "verb"),
            *fields,
            _text(optional, "optional").isNotNull().alias("optional"),
        )
    )


def _empty_edits() -> Column:
    return array().cast(EDITS_TYPE)


def _text(value: Column | str | None, name: str) -> Column:
    """Cast to an aliased string column, converting the empty string of an unmatched capture group to null."""
    text = lit(value).cast("string")
    return when(text != "", text).alias(name)


def _match_each_item(
    items: Column, handlers: dict[str, Callable[..., Column]], prefix: str = ""
) -> Column:
    """Apply `_first_match` to each item of a comma-separated list and flatten the resulting arrays."""
    texts = transform(
        split(items, _TOP_LEVEL_COMMA), lambda item: concat(lit(prefix), trim(item))
    )
    return flatten(
        array_compact(transform(texts, lambda text: _first_match(text, handlers)))
    )


def _first_match(text: Column, handlers: dict[str, Callable[..., Column]]) -> Column:
    """Find the first pattern that matches the start of the text and apply its handler to the capture groups."""
    branches = []
    for pattern, handler in handlers.items():
        groups = [
            regexp_extract(text, f"^{pattern}", index + 1)
            for index in range(re.compile(pattern).groups)
        ]
        branches.append(when(text.rlike(f"^{pattern}"), handler(*groups)))
    return coalesce(*branches)
