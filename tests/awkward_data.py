"""Generate small test datasets with many edge cases.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from skyledger.functions.epoch import DAY, MIN_EPOCH_SECONDS, HOUR, MAX_EPOCH_SECONDS
from skyledger.operators.codec import STATE_VECTOR_INDEXES
from skyledger.schemas import EVENT_SCHEMA
from skyledger.sources.datasets import DATASETS
from tests.support import create_arrow_table, at

# 2024-10-28 00:00:00 UTC.
START_EPOCH_SECONDS = 1_730_073_600

# Time gaps on both sides of every threshold that the operators use.
GAP_SECONDS = [1, 59, 149, 150, 151, 299, 300, 301, 899, 900, 901, 6 * HOUR, 2 * DAY]
ADDRESSES = [
    "000001",
    "a1",
    "A1",
    "a1 ",
    "",
    "é",
    "\U0001f6e9",
    "￮",
    "b2",
    "c3",
    "d4",
    "e5",
]
START_COORDINATES = [
    (0.0, 179.99),
    (0.01, -179.99),
    (89.99, 10.0),
    (89.98, -170.0),
    (-0.004, -0.004),
    (47.0, 8.0),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -5.0, 0.0]
EDGE_CASE_STRINGS = [None, "", "  ", " ab1 ", "AB1", "\tab1", "ab1 ", "é1"]
EDGE_CASE_VALUES = {
    "event_time": [
        None,
        START_EPOCH_SECONDS * 1000,
        MIN_EPOCH_SECONDS - 1,
        MAX_EPOCH_SECONDS + 1,
        2**63 - 1,
        -(2**63),
    ],
    "icao24": [None],
    "callsign": EDGE_CASE_STRINGS,
    "origin_country": [None, "", " ", " X ", "x", "X ", 'd\'Y, "Z"'],
    "time_position": [None, 0, START_EPOCH_SECONDS * 1000, -(2**63)],
    "last_contact": [None, 0, 2**63 - 1],
    "longitude": [None, math.nan, 180.0, -180.0, 180.25],
    "latitude": [None, math.nan, 90.0, -90.0, -90.25, math.inf],
    "baro_altitude": EDGE_CASE_NUMBERS,
    "on_ground": [None, True, False],
    "velocity": EDGE_CASE_NUMBERS,
    "true_track": [*EDGE_CASE_NUMBERS, 360.0, 360.25],
    "vertical_rate": EDGE_CASE_NUMBERS,
    "geo_altitude": EDGE_CASE_NUMBERS,
    "squawk": [None, "", "7700 ", "7600", "0042"],
}
MALFORMED_JSON = [
    "{oops",
    "[]",
    "null",
    "12",
    '"text"',
    '[{"icao24":"a1"}]',
    "{'icao24':'a1'}",
    '{"icao24":"a1"} x',
    "{}",
]
WRONG_TYPE_VALUES = [1.5, "12", "n/a", "", [300], {"a": 1}, True, 7]


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw = _generate_raw_events(rng)
    stored = [_to_stored_event(rng, row) for row in rng.choices(raw, k=500)]
    json_events = [
        {name: _to_json_value(row[name]) for name in EVENT_SCHEMA.names}
        for row in rng.sample(raw, 400)
    ]
    return {
        "raw_events": raw,
        "poll_responses": _generate_poll_responses(rng, json_events),
        "topic_messages": _generate_messages(rng, json_events),
        "landing_files": _generate_landing_files(rng, json_events),
        "stored_observations": stored,
        "stored_positions": [
            _to_stored_event(rng, row) for row in rng.choices(stored + raw[:200], k=500)
        ],
        "stored_aircraft": [row for row in stored[:30] if row["icao24"] != "a1"]
        + [{"icao24": "retired"}, {}],
        "stored_metrics": _generate_metrics(rng),
    }


def write_datasets(folder: Path, rows_by_dataset: dict[str, list[dict]]) -> str:
    """Write each dataset as a directory of two Parquet files. Datasets missing from ``rows_by_dataset`` are empty."""
    for name, schema in DATASETS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            table = create_arrow_table(rows_by_dataset.get(name, [])[part::2], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def _generate_raw_events(rng: Random) -> list[dict]:
    start_times = [
        START_EPOCH_SECONDS - 600,
        START_EPOCH_SECONDS + 6 * HOUR - 300,
        START_EPOCH_SECONDS + 4 * DAY - 1200,
        START_EPOCH_SECONDS + 9 * DAY,
    ]
    rows = [
        row
        for icao24 in ADDRESSES
        for start in start_times
        for row in _generate_track(rng, icao24, start, 50)
    ]
    rows += [
        *_generate_track(rng, "a1", -1200, 40),
        *_generate_track(rng, "b2", MIN_EPOCH_SECONDS + DAY, 5),
    ]
    rows += [
        rows[0] | {"icao24": "endless", "event_time": START_EPOCH_SECONDS + 900 * step}
        for step in range(300)
    ]
    rows = [_inject_edge_cases(rng, row, 0.015) for row in rows]
    rows += rng.choices(rows, k=200) + [
        _inject_edge_cases(rng, row, 0.15) for row in rng.choices(rows, k=400)
    ]
    rng.shuffle(rows)
    return [
        row | {"landed_at": _generate_landing_time(rng, row["event_time"])}
        for row in rows
    ]


def _generate_track(
    rng: Random, icao24: str, event_time: int, num_events: int
) -> list[dict]:
    latitude, longitude = rng.choice(START_COORDINATES)
    state = {
        "callsign": "ab1",
        "origin_country": "X",
        "on_ground": True,
        "squawk": "1000",
    }
    heading, heading_change, rows = 0.0, 0.0, []
    for _ in range(num_events):
        if rng.random() < (0.5 if state["on_ground"] else 0.08):
            state["on_ground"] = not state["on_ground"]
        if rng.random() < 0.08:
            state |= {
                "callsign": rng.choice(EDGE_CASE_STRINGS),
                "squawk": rng.choice(["1000", "7500", "7700"]),
            }
            state["origin_country"] = rng.choice("XYZ")
            heading_change = rng.choice([0.0, 19.75, 20.0, 90.0, -120.0, 180.0])
        if rng.random() < 0.04:
            latitude, longitude = rng.choice(START_COORDINATES)
        latitude = min(90.0, latitude + rng.uniform(-0.01, 0.01))
        longitude = (longitude + rng.uniform(-0.02, 0.02) + 180) % 360 - 180
        heading = (heading + heading_change) % 360
        altitude = rng.choice([-100.0, 0.0, 199.75, 200.0, 1700.0, 1900.0])
        motion = {
            "velocity": rng.randrange(1000) / 4,
            "vertical_rate": rng.choice([-8.0, -1.0, 0.0, 9.0]),
        }
        times = {
            "event_time": event_time,
            "time_position": event_time - rng.choice([0, 60, 61]),
            "last_contact": event_time,
        }
        position = {
            "latitude": latitude,
            "longitude": longitude,
            "baro_altitude": altitude,
            "geo_altitude": altitude + 25,
        }
        rows.append(
            {"icao24": icao24, "true_track": heading}
            | state
            | motion
            | times
            | position
        )
        event_time += rng.choice(GAP_SECONDS) if rng.random() < 0.08 else 60
    return rows


def _inject_edge_cases(rng: Random, row: dict, rate: float) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < rate
    }


def _generate_landing_time(rng: Random, event_time: int | None):
    base_time = (
        event_time
        if event_time and abs(event_time - START_EPOCH_SECONDS) < 100 * DAY
        else START_EPOCH_SECONDS
    )
    return at(base_time + rng.choice([-2.5, 0, 30.9, 3600.5, 3601, 3 * DAY]))


def _to_stored_event(rng: Random, row: dict) -> dict:
    row = _inject_edge_cases(rng, row, 0.03)
    has_valid_time = (
        row["event_time"] is not None
        and MIN_EPOCH_SECONDS <= row["event_time"] <= MAX_EPOCH_SECONDS
    )
    return row | {"event_timestamp": at(row["event_time"]) if has_valid_time else None}


def _generate_metrics(rng: Random) -> list[dict]:
    return [
        {
            "event_date": rng.choice(
                [
                    None,
                    *(
                        at(START_EPOCH_SECONDS + day * DAY).date()
                        for day in range(-6, 8)
                    ),
                ]
            ),
            "origin_country": rng.choice([None, "", "X", "Y", "x"]),
            "total_observations": rng.choice([None, -1, 0, 1, 2]),
            "active_aircraft": rng.choice([None, -1, 1]),
            "avg_velocity": rng.choice(EDGE_CASE_NUMBERS),
        }
        for _ in range(80)
    ]


def _to_json_value(value: object) -> object:
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _generate_json_payload(rng: Random, row: dict) -> str:
    random_value = rng.random()
    if random_value < 0.2:
        row = row | {
            rng.choice(
                [*EVENT_SCHEMA.names, "extra", "ICAO24", 'quo"te\\', ""]
            ): rng.choice(WRONG_TYPE_VALUES)
        }
    text = json.dumps(
        dict(rng.sample(list(row.items()), len(row) - (random_value < 0.3))),
        ensure_ascii=random_value < 0.6,
    )
    if random_value > 0.94:
        return text[: rng.randrange(1, len(text))]
    return rng.choice(MALFORMED_JSON) if random_value > 0.85 else text


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    payloads = [
        _generate_json_payload(rng, row).encode()
        for row in events + [_inject_edge_cases(rng, row, 0) for row in events[:50]]
    ]
    payloads += [
        None,
        b"",
        b"\xff\xfe",
        b'{"icao24":"\xff"}',
        json.dumps(events[0], indent="\r\t").encode(),
    ]
    offsets = {-1: -70, 0: 0, 7: 2**22 - 100}
    rows = []
    for payload in payloads:
        partition = rng.choice(list(offsets))
        offsets[partition] += (
            rng.choice([2, 3, 63, 64, 65, 2**22]) if rng.random() < 0.1 else 1
        )
        message = {
            "partition_id": partition,
            "message_offset": offsets[partition],
            "payload": payload,
        }
        rows += [
            message | {"published_at": at(START_EPOCH_SECONDS + len(rows) * 600)}
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_landing_files(rng: Random, events: list[dict]) -> list[dict]:
    lines = [_generate_json_payload(rng, row) for row in events] + [
        "",
        "  ",
        "\t",
        '{"icao24":"a1"}\r',
    ] * 5
    texts = [
        "\n".join(rng.choices(lines, k=25)) + rng.choice(["", "\n"]) for _ in range(16)
    ]
    texts += [texts[0], texts[0], "", " \n"]
    names = [
        "_hidden.json",
        ".dot.json",
        "a b+c%20.json",
        "é[1]*:.json",
        *(f"f{n}.json" for n in range(len(texts))),
    ]
    times = [
        at(START_EPOCH_SECONDS + rng.choice([0, 0.999999, DAY - 0.5, DAY, 20 * DAY]))
        for _ in texts
    ]
    return [
        {"file_name": name, "landed_at": time, "file_text": text}
        for name, time, text in zip(names, times, texts)
    ]


def _generate_poll_responses(rng: Random, events: list[dict]) -> list[dict]:
    def generate_state_vector() -> object:
        row, vector = rng.choice(events), [None] * 17
        for name, index in STATE_VECTOR_INDEXES.items():
            vector[index] = (
                rng.choice([1.5, "n/a", [300]]) if rng.random() < 0.02 else row[name]
            )
        return (
            rng.choice([None, [], vector[:14], vector[:15], 7, {"a": 1}])
            if rng.random() < 0.2
            else vector
        )

    times = [
        None,
        START_EPOCH_SECONDS * 1000,
        1.5,
        *(START_EPOCH_SECONDS + poll * 20_000 for poll in range(20)),
    ]
    documents = [
        {"time": time, "states": [generate_state_vector() for _ in range(12)]}
        for time in times
    ]
    documents += [
        {"states": [generate_state_vector(), generate_state_vector()]},
        {"time": 1},
        *({"states": states} for states in (None, [], 7, {"a": []})),
    ]
    bodies = [
        json.dumps(document, indent=rng.choice([None, 1])) for document in documents
    ]
    bodies += [
        bodies[5],
        bodies[5][:-1],
        bodies[5][:-2],
        bodies[5][:300],
        None,
        "",
        *MALFORMED_JSON,
    ]
    statuses = rng.choices([200, 399, 400, 503, None], [12, 2, 1, 1, 1], k=len(bodies))
    return [
        {
            "poll_id": poll_id,
            "polled_at": at(START_EPOCH_SECONDS + poll_id * 9000),
            "http_status": status,
            "body": body,
        }
        for poll_id, (status, body) in enumerate(zip(statuses, bodies))
    ]
