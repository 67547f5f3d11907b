"""Decode CDC messages into typed columns and assign a rejection reason to those that can't be applied.

A message value is ``{"before": row, "after": row, "source": {...}, "op": ..., "ts_ms": ...}``. Decoding keeps
the original message columns and adds the following:

``dataset``                   name of the dataset that owns the topic
``reason``                    null for a valid change, otherwise the first of `REJECTION_REASONS` that applies
``op``, ``id``                operation code and the row image's key (``before`` for a delete, otherwise ``after``)
``source_ms``, ``capture_ms`` when the source made the change and when it was captured
``tx``, ``seq``               source transaction and the row's sequence number within it
``before``, ``after``         typed row images with lowercase field names; omitted by the header-only functions

A typical message is parsed once, and a column is computed only if it is used. The few messages for which the
typed parse is inconclusive are parsed again. Duplicate rows are preserved; see `deduplicate_messages`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from rowrelay.datasets import Dataset, Field
from rowrelay.functions import strict_json
from rowrelay.functions.values import finite_or_null

MESSAGE_COLUMNS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
}
POSITION_COLUMNS = ("msg_partition", "msg_offset")
# Snapshot read, insert, update and delete.
OPS = "rcud"

_REJECTION_RULES = {
    "null_value": "msg_value IS NULL",
    "other_topic": "dataset IS NULL",
    "bad_json": "_mistyped IS NULL",
    "unknown_op": f"op IS NULL OR op NOT IN {tuple(OPS)}",
    "missing_image": "NOT _has_image",
    "null_key": "id IS NULL",
    "bad_field": "_has_misfit",
}
REJECTION_REASONS = tuple(_REJECTION_RULES)

_VALUE_TEXT_SQL = "CAST(msg_value AS STRING)"
_IMAGES = ("before", "after")
_NUMERIC_HEADER_FIELDS = {
    "source_ms": "source.ts_ms",
    "capture_ms": "ts_ms",
    "tx": "source.tx",
    "seq": "source.seq",
}
_HEADER_COLUMNS = ("dataset", "reason", "op", "id", *_NUMERIC_HEADER_FIELDS)


def decode(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Decode all messages on a dataset's topic, including invalid ones. Fields with a type mismatch become null."""
    images = [
        f"IF(reason IS NULL, {_valid_image_sql(dataset, image)}, {_best_effort_image_sql(dataset, image)}) AS {image}"
        for image in _IMAGES
    ]
    return _with_header(filter_by_topics(messages, [dataset]), [dataset]).selectExpr(
        *messages.columns, *_HEADER_COLUMNS, *images
    )


def decode_changes(messages: DataFrame, dataset: Dataset, ops: str = OPS) -> DataFrame:
    """Decode the valid changes on a dataset's topic that have one of the given ops."""
    images = [f"{_valid_image_sql(dataset, image)} AS {image}" for image in _IMAGES]
    return _decode_valid_headers(messages, [dataset], ops).selectExpr(
        *messages.columns, *_HEADER_COLUMNS, *images
    )


def decode_headers(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Decode the headers of all messages on the datasets' topics in a single scan."""
    return decode_log(filter_by_topics(messages, datasets), datasets)


def decode_change_headers(
    messages: DataFrame, datasets: Sequence[Dataset], ops: str = OPS
) -> DataFrame:
    """Decode the headers of the datasets' valid changes that have one of the given ops, in a single scan."""
    return _decode_valid_headers(messages, datasets, ops).select(
        *messages.columns, *_HEADER_COLUMNS
    )


def decode_log(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Like `decode_headers`, but keep other topics too. Their non-null values get the reason ``other_topic``."""
    return _with_header(messages, datasets).select(*messages.columns, *_HEADER_COLUMNS)


def filter_valid(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL")


def invalid(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL")


def deduplicate_messages(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message, with its dataset, log position and the given columns.

    Duplicates of a message are identical, so a distinct over a narrow projection removes them. This aggregates
    map-side and never shuffles the raw bytes.
    """
    return decoded.select("dataset", *POSITION_COLUMNS, *columns).distinct()


def filter_by_topics(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return messages.filter(col("topic").isin([dataset.topic for dataset in datasets]))


def case_by_topic(
    datasets: Sequence[Dataset], build_sql: Callable[[Dataset], str]
) -> str:
    """Build a CASE expression that evaluates to ``build_sql(dataset)`` for the dataset that owns a row's topic."""
    cases = " ".join(
        f"WHEN '{dataset.topic}' THEN {build_sql(dataset)}" for dataset in datasets
    )
    return f"CASE topic {cases} END"


def dataset_name(datasets: Sequence[Dataset]) -> Column:
    """Return the name of the dataset that owns a row's topic."""
    return expr(case_by_topic(datasets, lambda dataset: f"'{dataset.name}'")).alias(
        "dataset"
    )


def log_position() -> Column:
    """Return the sort key for a key's changes: partition, then offset. Timestamps and arrival order are unreliable."""
    return struct(*POSITION_COLUMNS)


def message_key_sql(dataset: Dataset) -> str:
    """Build SQL that serializes ``id`` as a JSON message key, such as ``{"id":7}``."""
    return f"""concat('{{"{dataset.key_field.name}":', id, '}}')"""


def key_id(datasets: Sequence[Dataset]) -> Column:
    """Parse the integer key from the JSON object in ``msg_key``, or return null if it is missing or invalid."""

    def parse_key_sql(dataset: Dataset) -> str:
        key_field = f"`{dataset.key_field.name}`"
        return (
            strict_json.parse_object(
                strict_json.decode_utf8("msg_key"), f"struct<{key_field} bigint>"
            )
            + f".{key_field}"
        )

    return expr(case_by_topic(datasets, parse_key_sql))


def may_have_op(ops: str) -> Column:
    """Build a raw-byte prefilter that matches every message with one of the ops and avoids parsing most others.

    JSON can encode a one-letter string in only two ways: literally or as a Unicode escape.
    """
    encodings = [f'"{op}"' for op in ops] + [rf"\\u{ord(op):04x}" for op in ops]
    return expr(
        " OR ".join(
            f"contains({_VALUE_TEXT_SQL}, '{encoding}')" for encoding in encodings
        )
    )


def _decode_valid_headers(
    messages: DataFrame, datasets: Sequence[Dataset], ops: str
) -> DataFrame:
    messages = filter_by_topics(messages, datasets)
    if set(ops) == set(OPS):
        return filter_valid(_with_header(messages, datasets))
    return filter_valid(
        _with_header(messages.filter(may_have_op(ops)), datasets).filter(
            col("op").isin(*ops)
        )
    )


def _with_header(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Add the header columns and the raw image columns named by `_raw_image_column`."""
    key_sql = case_by_topic(
        datasets,
        lambda dataset: f"{_key_image_sql(dataset)}.`{dataset.key_field.name}`",
    )
    derived_columns = {
        "id": f"CAST({key_sql} AS BIGINT)",
        "_has_image": case_by_topic(
            datasets, lambda dataset: f"{_key_image_sql(dataset)} IS NOT NULL"
        ),
        "_has_misfit": case_by_topic(datasets, _has_type_mismatch_sql),
    }
    for name, path in _NUMERIC_HEADER_FIELDS.items():
        derived_columns[name] = (
            f"coalesce(_{name}, IF(_mistyped, {strict_json.extract_bigint(_VALUE_TEXT_SQL, path)}, NULL))"
        )
    rejection_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    return (
        _with_parsed_envelope(messages, datasets)
        .select(
            "*",
            dataset_name(datasets),
            *(expr(f"{sql} AS {name}") for name, sql in derived_columns.items()),
        )
        .selectExpr("*", f"CASE {rejection_cases} END AS reason")
    )


def _with_parsed_envelope(
    messages: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Add the envelope fields and ``_mistyped``, which flags any type mismatch and is null if there is no envelope."""

    def coalesce_across_datasets(path: str) -> str:
        return f"coalesce({', '.join(f'parsed.`{dataset.name}`.{path}' for dataset in datasets)})"

    field_exprs = [
        f"{coalesce_across_datasets('mistyped')} AS _mistyped",
        f"{coalesce_across_datasets('value.op')} AS op",
        *(
            f"{coalesce_across_datasets(f'value.{path}')} AS _{name}"
            for name, path in _NUMERIC_HEADER_FIELDS.items()
        ),
        *(
            f"parsed.`{d.name}`.value.{image} AS {_raw_image_column(d, image)}"
            for d in datasets
            for image in _IMAGES
        ),
    ]
    envelopes = ", ".join(
        f"{_parse_envelope_sql(dataset)} AS `{dataset.name}`" for dataset in datasets
    )
    single_row_array = f"transform(array(struct({envelopes})), parsed -> struct({', '.join(field_exprs)}))"
    # Catalyst pushes a filter through a projection by copying its expressions, which would repeat the parse for
    # every field that the filter references. It doesn't push filters through a generator.
    return messages.selectExpr("*", f"inline({single_row_array})")


def _parse_envelope_sql(dataset: Dataset) -> str:
    image_schema = _raw_image_type(dataset.fields)
    source_schema = "struct<ts_ms bigint, tx bigint, seq bigint>"
    envelope_schema = f"struct<op string, ts_ms bigint, source {source_schema}, before {image_schema}, after {image_schema}>"
    parsed = strict_json.parse_object_permissive(
        strict_json.decode_utf8("msg_value"), envelope_schema
    )
    return f"IF(topic = '{dataset.topic}', {parsed}, NULL)"


def _raw_image_column(dataset: Dataset, image: str) -> str:
    """Return the column name for a parsed row image whose temporal fields are still strings."""
    return f"_{image}_of_{dataset.name}"


def _raw_image_type(fields: Sequence[Field]) -> str:
    field_definitions = (
        f"`{field.name}` {'string' if field.is_time else field.type}"
        for field in fields
    )
    return f"struct<{', '.join(field_definitions)}>"


def _key_image_sql(dataset: Dataset) -> str:
    return f"IF(op = 'd', {_raw_image_column(dataset, 'before')}, {_raw_image_column(dataset, 'after')})"


def _has_type_mismatch_sql(dataset: Dataset) -> str:
    """Build SQL that checks whether either row image has a field with a type mismatch.

    The second parse also keeps this large predicate out of whole-stage code generation, which would put it in a
    single Java method too long for the JIT compiler.
    """
    strict_fields = [field for field in dataset.fields if not field.lenient]
    image_conditions = []
    for image in _IMAGES:
        conditions = [
            f"_mistyped AND {strict_json.is_mistyped(_VALUE_TEXT_SQL, image, _raw_image_type(strict_fields))}"
        ]
        conditions += [
            f"NOT {_is_valid_time_sql(dataset, image, field)}"
            for field in strict_fields
            if field.is_time
        ]
        if magnitudes := [
            f"abs({_raw_image_column(dataset, image)}.`{field.name}`)"
            for field in strict_fields
            if field.is_floating
        ]:
            conditions.append(
                f"greatest(0D, {', '.join(magnitudes)}) = double('infinity')"
            )
        image_conditions.append(
            f"{_raw_image_column(dataset, image)} IS NOT NULL AND ({' OR '.join(conditions)})"
        )
    return " OR ".join(image_conditions)


def _is_valid_time_sql(dataset: Dataset, image: str, field: Field) -> str:
    return strict_json.is_time(
        f"{_raw_image_column(dataset, image)}.`{field.name}`",
        field.type,
        _VALUE_TEXT_SQL,
        f"{image}.{field.name}",
    )


def _valid_image_sql(dataset: Dataset, image: str) -> str:
    """Build SQL for the typed row image of a valid change. Only lenient fields still need validation."""
    values = [
        (_validated_field_sql if field.lenient else _typed)(dataset, image, field)
        for field in dataset.fields
    ]
    return f"IF({_raw_image_column(dataset, image)} IS NULL, NULL, {_row_struct_sql(dataset, values)})"


def _best_effort_image_sql(dataset: Dataset, image: str) -> str:
    """Build SQL for the typed row image of any message, valid or not.

    The lambda keeps these large, rarely needed checks out of generated code.
    """
    values = [_validated_field_sql(dataset, image, field) for field in dataset.fields]
    return f"transform(array({_raw_image_column(dataset, image)}), sent -> IF(sent IS NULL, NULL, {_row_struct_sql(dataset, values)}))[0]"


def _row_struct_sql(dataset: Dataset, values: Sequence[str]) -> str:
    return f"struct({', '.join(f'{value} AS `{column}`' for column, value in zip(dataset.columns, values))})"


def _typed(dataset: Dataset, image: str, field: Field) -> str:
    """Build SQL for the typed value of a field that is known to be valid."""
    raw_value = f"{_raw_image_column(dataset, image)}.`{field.name}`"
    return (
        strict_json.parse_temporal(raw_value, field.type)
        if field.is_time
        else raw_value
    )


def _validated_field_sql(dataset: Dataset, image: str, field: Field) -> str:
    """Build SQL for the typed value of a field, or null if the value is invalid for its type."""
    value = _typed(dataset, image, field)
    if field.is_time:
        return f"IF({_is_valid_time_sql(dataset, image, field)}, {value}, NULL)"
    return finite_or_null(value) if field.is_floating else value
