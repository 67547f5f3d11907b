"""Tests for CDC envelope decoding. All malformed messages are synthetic."""

import json
from copy import deepcopy
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest

from rowrelay.datasets import Dataset, Field
from rowrelay.operators import envelope
from rowrelay.taxi import DATASETS, TRIPS, USERS
from tests import plain
from tests.comparing import to_records, to_sorted_tuples
from tests.making import make_change, frame, make_message, stored_rows


def insert(fields_json: str) -> str:
    return f'{{"op":"c","after":{{"id":1,{fields_json}}}}}'


VALID_ENVELOPE = '{"op":"c","after":{"id":1}}'
VALUES_BY_REASON = {
    None: [
        VALID_ENVELOPE,
        ' {\n"after" : {"id" : -9223372036854775808}, "op" : "\\u0072"}\t',
        '{"op":"d","before":{"id":1},"after":7}',
        '{"op":"u","before":"gone","after":{"id":1},"source":[1],"ts_ms":"soon"}',
        '{"op":"c","after":{"id":1},"source":{"ts_ms":"17","tx":-4,"seq":"-4"},"ts_ms":1.0}',
        insert(
            '"fare_amount":3,"extra":-1E2,"tip_amount":12345678901234567890123,"VendorID":null'
        ),
        insert('"vendorid":"x","unknown":{"deep":[1e999]}'),
        insert('"store_and_fwd_flag":{"a" : [1, true, "é"]}'),
        insert('"created_at":1719792000000'),
        insert('"created_at":-1,"note":"-1"'),
        insert('"created_at":"2024-02-29T23:59:59.999999-09:30"'),
        insert('"created_at":"2000-02-29T00:00:00.5Z"'),
    ],
    "null_value": [None],
    "bad_json": [
        "",
        "null",
        "7",
        f"[{VALID_ENVELOPE}]",
        VALID_ENVELOPE[:-1],
        f"{VALID_ENVELOPE} x",
        f"{VALID_ENVELOPE}{VALID_ENVELOPE}",
        f"{VALID_ENVELOPE},{VALID_ENVELOPE}",
        f'{VALID_ENVELOPE},null],"closed":true}} junk',
        f'{VALID_ENVELOPE},null],"other":[1',
        f'{VALID_ENVELOPE}],"items":[{VALID_ENVELOPE}',
        f"\ufeff{VALID_ENVELOPE}",
        VALID_ENVELOPE.replace('"', "'"),
        insert(""),
        insert('"extra":NaN'),
        insert('"extra":01'),
        insert('"store_and_fwd_flag":"\n"'),
        insert('"store_and_fwd_flag":"?"').encode().replace(b"?", b"\xe9"),
        insert('"store_and_fwd_flag":"?"').encode().replace(b"?", b"\xed\xa0\x80"),
    ],
    "unknown_op": [
        "{}",
        *(
            VALID_ENVELOPE.replace('"c"', op)
            for op in ('"C"', '"c "', '"t"', '""', "null", "1", '["c"]')
        ),
    ],
    "missing_image": [
        '{"op":"c"}',
        '{"op":"u","after":[]}',
        '{"op":"r","after":""}',
        VALID_ENVELOPE.replace('"c"', '"d"'),
    ],
    "null_key": [
        '{"op":"c","after":{}}',
        '{"op":"c","after":{"ID":1}}',
        *(
            VALID_ENVELOPE.replace("1", key)
            for key in ("null", '"1"', "1.0", "true", "9223372036854775808")
        ),
    ],
    "bad_field": [
        '{"op":"u","before":{"id":"1"},"after":{"id":1}}',
        '{"op":"d","before":{"id":1},"after":{"extra":"x"}}',
        '{"op":"d","before":{"id":1,"created_at":"x"}}',
        '{"op":"u","before":{"created_at":"x"},"after":{"id":1,"created_at":"x"}}',
        '{"op":"u","before":{"created_at":"1000"},"after":{"id":1,"created_at":1000}}',
        *(
            insert(f'"VendorID":{value}')
            for value in ("2147483648", "1.0", '"1"', '""', "{}")
        ),
        *(
            insert(f'"extra":{value}')
            for value in ('"1.5"', '"NaN"', "1e999", "-1e999", "false")
        ),
        *(
            insert(f'"created_at":{value}')
            for value in ('"1719792000000"', "1.5", "253402300800000", '"\\u0031"')
        ),
        *(
            insert(f'"created_at":"{text}"')
            for text in (
                "2023-02-29T00:00:00Z",
                "1900-02-29T00:00:00Z",
                "2024-04-31T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01T00:00:60Z",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00Z",
                "2024-01-01T00:00:00.1234567Z",
                "2024-01-01T00:00:00Z\\n",
                "0000-01-01T00:00:00Z",
            )
        ),
    ],
}
CASES = [
    (reason, value) for reason, values in VALUES_BY_REASON.items() for value in values
]
MESSAGES = [
    make_message(offset, value, topic=TRIPS.topic)
    for offset, (_, value) in enumerate(CASES)
]


def assert_decoding_matches_reference(
    spark, messages: list[dict], dataset: Dataset
) -> None:
    decoded_rows = to_records(envelope.decode(frame(spark, messages), dataset))
    assert len(decoded_rows) == sum(
        message["topic"] == dataset.topic for message in messages
    )
    for row in decoded_rows:
        assert row == plain.decode(row, dataset)


@pytest.fixture(scope="module")
def reasons(spark) -> dict[int, str | None]:
    return dict(
        to_sorted_tuples(
            envelope.decode_headers(frame(spark, MESSAGES), DATASETS),
            "msg_offset",
            "reason",
        )
    )


@pytest.mark.parametrize(
    "offset", range(len(CASES)), ids=lambda offset: f"{CASES[offset][0]}-{offset}"
)
def test_assigns_expected_rejection_reason(reasons, offset):
    expected_reason, value = CASES[offset]
    assert reasons[offset] == expected_reason, value


def test_preserves_parseable_values(spark):
    assert_decoding_matches_reference(spark, MESSAGES, TRIPS)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_decoding_matches_reference_for_randomly_corrupted_messages(
    spark, odd_folder, dataset
):
    rng = Random(5)
    valid_payloads = [
        change["msg_value"]
        for change in plain.get_valid_changes(
            stored_rows(odd_folder, "change_messages"), dataset
        )
    ]
    surrogate_free_payloads = [
        value for value in valid_payloads if b"\\ud" not in value
    ]

    def corrupt_payload(value: bytes) -> bytes:
        pos = rng.randrange(len(value))
        return (
            value[:pos]
            + bytes(rng.sample(b'"{}[],:0-.e \xff', rng.randrange(2)))
            + value[pos + pos % 2 :]
        )

    messages = [
        make_message(
            offset,
            corrupt_payload(rng.choice(surrogate_free_payloads)),
            topic=dataset.topic,
        )
        for offset in range(4000)
    ]
    assert_decoding_matches_reference(spark, messages, dataset)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_decoding_matches_reference_for_fields_of_arbitrary_type(
    spark, odd_folder, dataset
):
    rng = Random(7)
    valid_payloads = [
        change["msg_value"]
        for change in plain.get_valid_changes(
            stored_rows(odd_folder, "change_messages"), dataset
        )
    ]
    replacements = (
        None,
        True,
        7,
        -7,
        2**63,
        1.5,
        "",
        "7",
        "d",
        [],
        ["7"],
        [{"id": 1, "tx": 2}],
        {},
        {"id": {"id": 1}},
    )

    def mutate_fields(value: bytes) -> dict:
        payload = json.loads(value)
        for _ in range(rng.randint(1, 3)):
            parent = rng.choice(
                [
                    payload,
                    *(
                        member
                        for member in payload.values()
                        if isinstance(member, dict) and member
                    ),
                ]
            )
            parent[rng.choice([*parent])] = deepcopy(rng.choice(replacements))
        return payload

    messages = [
        make_message(
            offset, mutate_fields(rng.choice(valid_payloads)), topic=dataset.topic
        )
        for offset in range(4000)
    ]
    assert_decoding_matches_reference(spark, messages, dataset)


def test_op_filter_handles_json_escapes_and_ignores_other_fields(spark):
    messages = [
        make_change(0, "d", 1),
        make_message(1, '{"op":"\\u0064","before":{"id":2}}'),
        make_change(2, "c", 3, name="d"),
        make_change(3, "u", 4),
    ]
    assert to_sorted_tuples(
        envelope.decode_changes(frame(spark, messages), USERS, ops="d"), "id"
    ) == [(1,), (2,)]


def test_topics_match_exactly_and_each_dataset_uses_its_own_schema(spark):
    messages = [
        make_change(0, "c", 1, USERS, extra="undeclared for users"),
        make_change(1, "c", 1, TRIPS, extra="a number for trips"),
        {**make_change(2, "c", 1), "topic": f"{USERS.topic}_archive"},
    ]
    decoded_df = envelope.decode_log(frame(spark, messages), DATASETS)
    expected = [(0, "users", None), (1, "trips", "bad_field"), (2, None, "other_topic")]
    assert to_sorted_tuples(decoded_df, "msg_offset", "dataset", "reason") == expected


def test_decodes_additional_types_and_custom_key_column(spark):
    field_types = {
        "Code": "int",
        "price": "decimal(6,2)",
        "weight": "float",
        "sold": "boolean",
        "day": "date",
    }
    fields = (
        *(Field(name, sql_type) for name, sql_type in field_types.items()),
        Field("seen", "timestamp", lenient=True),
    )
    dataset = Dataset("items", "shop.items", fields, key="code")
    images = [
        {
            "Code": 1,
            "price": 12.5,
            "weight": 0.5,
            "sold": True,
            "day": "2024-02-29",
            "seen": 1000,
        },
        {"Code": 2, "day": -1, "seen": "never"},
        {"Code": 3, "day": "2023-02-29"},
        {"Code": 4, "sold": "yes"},
    ]
    messages = [
        make_message(n, {"op": "c", "after": image}, topic=dataset.topic)
        for n, image in enumerate(images)
    ]
    assert to_sorted_tuples(
        envelope.decode_changes(frame(spark, messages), dataset).select("id", "after.*")
    ) == [
        (
            1,
            1,
            Decimal("12.50"),
            0.5,
            True,
            date(2024, 2, 29),
            datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC),
        ),
        (2, 2, None, None, None, date(1969, 12, 31), None),
    ]


def test_parse_key_id(spark):
    expected_by_key = {'{"id":7}': 7, ' { "x" : 1, "id" : -7 } ': -7}
    expected_by_key |= dict.fromkeys(
        [
            None,
            "7",
            '{"id":"7"}',
            '{"id":7.0}',
            '{"ID":7}',
            '{"id":7}}',
            b'{"id":7,"x":"\xff"}',
        ]
    )
    messages_df = frame(
        spark,
        [make_message(offset, None, key) for offset, key in enumerate(expected_by_key)],
    )
    result_df = messages_df.select(
        "msg_offset", envelope.key_id(DATASETS).alias("key_id")
    )
    assert to_sorted_tuples(result_df) == list(enumerate(expected_by_key.values()))
