"""Codec tests for state vectors, messages and JSON lines. All inputs are synthetic; some are deliberately malformed."""

import json

from pyspark.sql.functions import lit

from skyledger.operators import codec
from skyledger.operators.feed_audit import poll_health
from skyledger.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, POLL_RESPONSE_SCHEMA
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    at,
    event,
    create_df,
    collect_dicts,
)

STATE_VECTOR = [
    "a00001",
    "ab1     ",
    "X",
    98,
    99,
    20.5,
    10.25,
    1000,
    False,
    200.0,
    90.0,
    -1.5,
    [1, 2],
    1100.0,
    "0042",
    False,
]
NULL_EVENT = dict.fromkeys(EVENT_SCHEMA.names)


def decode_snapshot_events(spark, *documents, status=200):
    polls = [
        {"http_status": status, "body": json.dumps(document)} for document in documents
    ]
    return collect_dicts(
        codec.extract_snapshot_events(
            create_df(spark, polls, POLL_RESPONSE_SCHEMA)
        ).drop("polled_at")
    )


def make_state_vector(**fields):
    overrides = {
        codec.STATE_VECTOR_INDEXES[name]: value for name, value in fields.items()
    }
    return [overrides.get(index, value) for index, value in enumerate(STATE_VECTOR)]


def messages(spark, *payloads):
    return create_df(
        spark,
        [
            {"published_at": at(MIDNIGHT_EPOCH_SECONDS), "payload": payload}
            for payload in payloads
        ],
        MESSAGE_SCHEMA,
    )


def test_maps_state_vector_elements_to_event_fields(spark):
    [actual] = decode_snapshot_events(spark, {"time": 100, "states": [STATE_VECTOR]})
    expected_values = [
        100,
        "a00001",
        "ab1",
        "X",
        98,
        99,
        20.5,
        10.25,
        1000.0,
        False,
        200.0,
        90.0,
        -1.5,
        1100.0,
        "0042",
    ]
    assert actual == dict(zip(EVENT_SCHEMA.names, expected_values))


def test_empty_or_failed_polls_yield_no_events(spark):
    assert (
        decode_snapshot_events(
            spark,
            {"time": 1},
            {"time": 1, "states": None},
            {"time": 1, "states": []},
            [STATE_VECTOR],
        )
        == []
    )
    assert (
        decode_snapshot_events(spark, {"time": 1, "states": [STATE_VECTOR]}, status=429)
        == []
    )
    assert (
        decode_snapshot_events(
            spark, {"time": 1, "states": [STATE_VECTOR]}, status=None
        )
        == []
    )


def test_skips_malformed_vectors_and_keeps_valid_ones(spark):
    states = [
        make_state_vector(icao24="a"),
        STATE_VECTOR[:14],
        None,
        7,
        make_state_vector(icao24="b")[:15],
    ]
    actual = decode_snapshot_events(spark, {"states": states})
    assert [(row["icao24"], row["event_time"]) for row in actual] == [
        ("a", None),
        ("b", None),
    ]


def test_empty_callsign_becomes_null_and_whitespace_becomes_empty(spark):
    states = [
        make_state_vector(callsign=callsign) for callsign in (None, "", "   ", "\tab1 ")
    ]
    assert [
        row["callsign"] for row in decode_snapshot_events(spark, {"states": states})
    ] == [None, None, "", "ab1"]


def test_vector_element_with_incompatible_type_becomes_null(spark):
    [actual] = decode_snapshot_events(
        spark,
        {
            "states": [
                make_state_vector(last_contact=1.5, velocity="n/a", latitude="10.5")
            ]
        },
    )
    assert (actual["last_contact"], actual["velocity"], actual["latitude"]) == (
        None,
        None,
        10.5,
    )


def test_events_round_trip_through_messages_and_json_lines(spark):
    edge_case = event(
        None,
        "",
        callsign='"é\\\n\U0001f6e9',
        squawk="0007",
        velocity=0.1 + 0.2,
        last_contact=2**63 - 1,
    )
    events = create_df(spark, [event(), edge_case, NULL_EVENT])
    encoded = codec.encode_messages(events, lit(at(MIDNIGHT_EPOCH_SECONDS)))
    assert all(
        list(json.loads(row["payload"])) == EVENT_SCHEMA.names
        for row in collect_dicts(encoded)
    )
    assert_same_rows(codec.decode_messages(encoded), events)
    assert_same_rows(codec.decode_lines(codec.message_lines(encoded)), events)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = b'{"event_time": 1.5, "icao24": 12, "callsign": {"a": [1]}, "on_ground": "no", "velocity": 3, "x": 1}'
    [actual] = collect_dicts(codec.decode_messages(messages(spark, payload)))
    assert actual == NULL_EVENT | {
        "icao24": "12",
        "callsign": '{"a":[1]}',
        "velocity": 3.0,
    }


def test_converts_each_payload_to_one_json_line(spark):
    payloads = [
        None,
        b"",
        b"\xff",
        b'{"icao24": "a1"',
        b'{\r\n "icao24": "a1",\n "unknown": 1\n}',
    ]
    lines = [
        row["line"]
        for row in collect_dicts(codec.message_lines(messages(spark, *payloads)))
    ]
    assert all(len(line.splitlines()) == 1 for line in lines)
    documents = [json.loads(line) for line in lines]
    assert [
        bytes.fromhex(document["unreadable_payload"]) for document in documents[1:4]
    ] == payloads[1:4]
    assert (documents[0], documents[4]) == ({}, {"icao24": "a1", "unknown": 1})


def test_payload_with_trailing_json_fragment_decodes_to_null_event(spark):
    suffixes = [
        '],"y":[1',
        '],"closed":true}',
        ',{"seal":"0"}]}',
        ',{}],"y":[1',
        '],"values":[{"icao24":"y"}',
        ",{}",
    ]
    payloads = [f'{{"icao24":"x"}}{suffix}'.encode() for suffix in suffixes]
    assert collect_dicts(codec.decode_messages(messages(spark, *payloads))) == [
        NULL_EVENT
    ] * len(payloads)


def test_rejects_string_encoded_state_vectors(spark):
    vector_json = json.dumps(STATE_VECTOR)
    body = json.dumps(
        {"states": [vector_json, f" \t{vector_json}", make_state_vector(icao24="[é")]}
    )
    bodies = [body, body.replace('"[', '"\\u005b')]
    polls = create_df(
        spark,
        [{"http_status": 200, "body": body} for body in bodies],
        POLL_RESPONSE_SCHEMA,
    )
    assert_same_rows(
        codec.extract_snapshot_events(polls).select("icao24"), [("[é",)] * 2
    )
    assert_same_rows(
        poll_health(polls).select("state_vectors", "unusable_vectors"), [(6, 4)]
    )


def test_suffixed_and_hex_numeric_strings_become_null(spark):
    states = [
        make_state_vector(velocity=text)
        for text in ("12d", "12.F", "0x1p3", "12", "1.2e1")
    ]
    assert [
        row["velocity"] for row in decode_snapshot_events(spark, {"states": states})
    ] == [None, None, None, 12.0, 12.0]
