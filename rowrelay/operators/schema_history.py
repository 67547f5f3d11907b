"""Schema history of each source table, built from the DDL statements on the schema-change topic.

Each statement defines a table version as a parent version plus a list of column edits. Copies and renames link
versions across tables, so each version's columns are derived by resolving its chain of ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from rowrelay.datasets import Dataset
from rowrelay.functions.clock import millis_to_timestamp
from rowrelay.functions.ddl import EDITS_TYPE, parse_table_changes
from rowrelay.functions.strict_json import parse_object, decode_utf8
from rowrelay.operators.chains import resolve_roots
from rowrelay.operators.envelope import POSITION_COLUMNS
from rowrelay.operators.ordered import log_order, with_following, with_preceding
from rowrelay.support.frames import create_local_df, union_all
from rowrelay.support.scratch import stage

# Maps each standard SQL target type to a pattern of source column types. Decimals keep their precision, and all
# other types are replicated as text.
_TARGET_TYPES = {
    "decimal(20)": r"serial|bigint\b.* unsigned",
    "bigint": r"bigint|(int|integer)\b.* unsigned",
    "integer": "tinyint|smallint|mediumint|integer|int",
    "double precision": "float|double|real",
    "boolean": "boolean|bool",
    "timestamp": "timestamp|datetime",
    "date": "date",
}

# Applies one ``edit`` to ``columns``: removes the column and, unless it is dropped, reinserts it at its new position.
_APPLY_EDIT_SQL = """
    transform(array(filter(state.columns, c -> c.name <> edit.name)), others -> IF(
        edit.verb = 'drop',
        others,
        array_insert(
            others,
            CAST(coalesce(
                IF(edit.place = 'first', 1, NULL),
                nullif(array_position(others.name, substring(edit.place, length('after ') + 1)), 0) + 1,
                nullif(array_position(state.columns.name, edit.name), 0),
                size(others) + 1) AS INT),
            named_struct(
                'name', edit.new_name,
                'type', coalesce(edit.type, get(filter(state.columns, c -> c.name = edit.name), 0).type)))))[0]
"""
# Replays a chain's edits. ``took_effect`` has one flag per edit, and ``is_sound`` becomes false at the first
# non-optional edit that can't be applied.
_REPLAY_EDITS_SQL = f"""
    aggregate(
        value,
        CAST(struct(array(), array(), true) AS
            struct<columns array<struct<name string, type string>>, took_effect array<boolean>, is_sound boolean>),
        (state, edit) -> transform(
            array(edit.verb <> 'unknown' AND array_contains(state.columns.name, edit.name) <> (edit.verb = 'add')
                AND (edit.new_name <> edit.name AND array_contains(state.columns.name, edit.new_name)) IS NOT TRUE),
            applies -> named_struct(
                'columns', IF(edit.verb = 'unknown' OR edit.optional AND NOT applies, state.columns, {_APPLY_EDIT_SQL}),
                'took_effect', array_append(state.took_effect, applies),
                'is_sound', state.is_sound AND (applies OR edit.optional)))[0])
"""
_VERSION_BYTES = 4096


def build_schema_history(
    messages: DataFrame, topic: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return one row per version of each ``database.table`` with its ordered columns, starting from the declared datasets.

    ``is_complete`` is false if the log doesn't include the table's creation, and from the first clause onward that
    is unrecognized or conflicts with the schema. For a complete version that alters a replicated table,
    ``target_ddl`` migrates the target from the previous version. Other changes to such a table need manual migration.
    """
    logged_versions = _parse_logged_versions(
        messages.filter(col("topic") == topic), topic.rpartition(".")[2]
    )
    versions = union_all(
        [logged_versions, _build_declared_versions(messages.sparkSession, datasets)]
    )
    versions = stage(
        versions.withColumn(
            "node", struct(*POSITION_COLUMNS, "step", "table_name", "action")
        ),
        "ddl",
    ).frame
    resolved_schemas = resolve_roots(
        _link_to_parent_versions(versions), "concat(further, value)", _VERSION_BYTES
    ).frame.selectExpr(
        "node",
        "root.action IN ('declared', 'create', 'drop') AS has_start",
        f"inline(array({_REPLAY_EDITS_SQL}))",
    )
    versions_with_next = with_following(
        versions,
        log_order("table_name", ties=("step",)),
        next=("min", "struct(node, valid_from)"),
    )
    migration_cases = " ".join(
        f"WHEN '{_get_source_table(dataset)}' THEN {_migration_sql(dataset)}"
        for dataset in datasets
    )
    return versions_with_next.join(resolved_schemas, "node").selectExpr(
        "table_name",
        *(
            f"IF(action = 'declared', NULL, {column}) AS {column}"
            for column in POSITION_COLUMNS
        ),
        "step",
        "action",
        "valid_from",
        "next.valid_from AS valid_to",
        "array_join(transform(columns, c -> concat_ws(' ', c.name, c.type)), ', ') AS columns",
        "has_start AND is_sound AS is_complete",
        f"IF(has_start AND is_sound AND action = 'alter', CASE table_name {migration_cases} END, NULL) AS target_ddl",
    )


def _get_source_table(dataset: Dataset) -> str:
    """Extract ``database.table`` from a change topic named ``server.database.table``."""
    return ".".join(dataset.topic.lower().split(".")[-2:])


def _parse_logged_versions(messages: DataFrame, default_database: str) -> DataFrame:
    def qualify_table_name(column: str) -> Column:
        database = lower(coalesce("db", lit(default_database)))
        return when(col(column).contains("."), col(column)).otherwise(
            concat(database, lit("."), column)
        )

    ddl_event = expr(
        parse_object(
            decode_utf8("msg_value"), "struct<db string, ddl string, ts_ms string>"
        )
    ).alias("entry")
    valid_from = coalesce(
        millis_to_timestamp(col("entry.ts_ms").try_cast("bigint")), "msg_timestamp"
    )
    versions = posexplode(parse_table_changes(col("entry.ddl"))).alias(
        "step", "version"
    )
    return (
        messages.select(*POSITION_COLUMNS, "msg_timestamp", ddl_event)
        .distinct()
        .select(*POSITION_COLUMNS, "entry.db", valid_from.alias("valid_from"), versions)
        .select(*POSITION_COLUMNS, "db", "step", "valid_from", "version.*")
        .withColumns(
            {
                column: qualify_table_name(column)
                for column in ("table_name", "based_on")
            }
        )
        .drop("db")
    )


def _build_declared_versions(
    spark: SparkSession, datasets: Sequence[Dataset]
) -> DataFrame:
    """Build baseline versions from the dataset declarations, ordered before all messages."""

    def build_add_edit(name: str, data_type: str) -> dict:
        return {
            "verb": "add",
            "name": name,
            "new_name": name,
            "type": data_type,
            "place": None,
            "optional": False,
        }

    tables = [
        (
            _get_source_table(dataset),
            [*starmap(build_add_edit, dataset.columns.items())],
        )
        for dataset in datasets
    ]
    declared_versions = create_local_df(
        spark, tables, {"table_name": "string", "edits": EDITS_TYPE}
    )
    return declared_versions.selectExpr(
        "*",
        "-1 AS msg_partition",
        "-1L AS msg_offset",
        "0 AS step",
        "'declared' AS action",
    )


def _link_to_parent_versions(versions: DataFrame) -> DataFrame:
    """Return ``node, parent, value``: each version, its parent version if one exists, and its own edits."""
    # Emit each version under its own table name and under its base table name. The latest preceding version of
    # the base table is its parent.
    table_refs = versions.selectExpr(
        "*", "stack(2, table_name, true, based_on, false) AS (name, makes)"
    )
    ordering = log_order("name", ties=("step", "makes"))
    table_refs = with_preceding(
        table_refs.filter("name IS NOT NULL"),
        ordering,
        base=("max", "IF(makes, node, NULL)"),
    )
    has_parent = "NOT makes AND base.action <> 'drop'"
    return table_refs.filter("NOT makes OR based_on IS NULL").selectExpr(
        "node",
        f"IF({has_parent}, base, NULL) AS parent",
        f"IF({has_parent} AND action = 'create', array(), edits) AS value",
    )


def _migration_sql(dataset: Dataset) -> str:
    """Build SQL that renders a version's own edits as ordered DDL statements for the target; null if there are none."""
    type_cases = " ".join(
        rf"WHEN e.type RLIKE r'^({pattern})\b' THEN '{target_type}'"
        for target_type, pattern in _TARGET_TYPES.items()
    )
    target_type_sql = f"CASE WHEN e.type RLIKE '^(decimal|numeric)' THEN replace(e.type, ' unsigned') {type_cases} ELSE 'text' END"
    clauses_sql = (
        f"array(IF(e.verb = 'add', concat('ADD COLUMN ', e.name, ' ', {target_type_sql}), NULL), "
        "IF(e.verb = 'drop', concat('DROP COLUMN ', e.name), NULL), "
        "IF(e.new_name <> e.name, concat('RENAME COLUMN ', e.name, ' TO ', e.new_name), NULL), "
        "IF(e.verb = 'change' AND e.type IS NOT NULL, "
        f"concat('ALTER COLUMN ', e.new_name, ' SET DATA TYPE ', {target_type_sql}), NULL))"
    )
    applied_edits_sql = (
        "filter(edits, (e, number) -> element_at(took_effect, number - size(edits)))"
    )
    statements_sql = f"transform(flatten(transform({applied_edits_sql}, e -> {clauses_sql})), c -> 'ALTER TABLE {dataset.name} ' || c)"
    return f"nullif(array_join({statements_sql}, '; '), '')"
