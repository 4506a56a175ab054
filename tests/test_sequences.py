"""Operators partitioned by time slice match a sequential pass over each aircraft's full history."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from skyledger.operators import sequences
from skyledger.operators.sequences import SLICE_SECONDS, RunAggregate
from skyledger.schemas import build_schema
from tests.support import assert_same_rows, create_df

ROW_SCHEMA = build_schema(icao24=StringType(), event_time=LongType(), state=LongType())
SPAN_SCHEMA = build_schema(icao24=StringType(), start=LongType(), end=LongType())


@pytest.fixture(scope="module")
def histories():
    """Return sorted (time, state) pairs per aircraft. Times cluster near slice boundaries, and some slices are empty."""
    rng = Random(5)

    def generate_history(slice_ids, states):
        offsets = [-901, -900, -60, -1, 0, 1, 60, 899, 900, 5000]
        times = {
            slice_id * SLICE_SECONDS + offset
            for slice_id in slice_ids
            for offset in rng.sample(offsets, 4)
        }
        return [(time, rng.choice(states)) for time in sorted(times)]

    busy_histories = {
        f"busy{i}": generate_history([-2, -1, 0, 1, 2, 9], [0, 0, 0, 1])
        for i in range(20)
    }
    sparse_history = [
        (slice_id * SLICE_SECONDS, slice_id // 3) for slice_id in range(8)
    ]
    return busy_histories | {
        "steady": generate_history(range(30), [1]),
        "sparse": sparse_history,
        "": [(0, 0)],
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    records = [
        dict(zip(ROW_SCHEMA.names, (icao24, *row)))
        for icao24, history in histories.items()
        for row in history
    ]
    Random(6).shuffle(records)
    return create_df(spark, records, ROW_SCHEMA)


def test_with_next(rows, histories):
    expected = [
        (icao24, time, next_time)
        for icao24, history in histories.items()
        for time, next_time in pairwise([*dict(history), None])
    ]
    actual_df = sequences.with_next(rows).select(
        "icao24", "point.event_time", col("next.event_time").alias("next")
    )
    assert_same_rows(actual_df, expected)


def test_with_previous(rows, histories):
    expected = [
        (
            icao24,
            time,
            prev_time if prev_time is not None and time - prev_time <= 900 else None,
        )
        for icao24, history in histories.items()
        for prev_time, time in pairwise([None, *dict(history)])
    ]
    lagged_df = sequences.with_previous(rows, within=900)
    assert_same_rows(
        lagged_df.select(
            "icao24", "event_time", col("previous.event_time").alias("before")
        ),
        expected,
    )


def test_with_previous_rejects_lookback_longer_than_one_slice(rows):
    with pytest.raises(ValueError, match="overlap"):
        sequences.with_previous(rows, within=SLICE_SECONDS + 1)


@pytest.mark.parametrize("longest_pause", [900, 10**9])
def test_aggregate_runs(rows, histories, longest_pause):
    expected = []
    for icao24, history in histories.items():
        runs = [[history[0][0]]]
        for (prev_time, prev_state), (time, state) in pairwise(history):
            if state != prev_state or time - prev_time > longest_pause:
                runs.append([])
            runs[-1].append(time)
        expected += [
            (icao24, run[0], run[-1], len(run), sum(run), run[-1] - run[0])
            for run in runs
        ]

    def is_same_run(previous, current):
        return (previous["state"] == current["state"]) & (
            sequences.elapsed(previous, current) <= longest_pause
        )

    base_columns = (
        "icao24",
        "first.event_time",
        col("last.event_time").alias("end"),
        "points",
    )
    assert_same_rows(
        sequences.aggregate_runs(rows, is_same_run).select(*base_columns),
        [run[:4] for run in expected],
    )
    aggregated_df = sequences.aggregate_runs(
        rows,
        is_same_run,
        {"times": RunAggregate(F.sum, col("event_time"))},
        {"span": sequences.elapsed},
    )
    assert_same_rows(aggregated_df.select(*base_columns, "times", "span"), expected)


def test_with_span(spark, rows, histories):
    bounds = [(-SLICE_SECONDS - 60, -1), (0, 0), (60, 9 * SLICE_SECONDS)]
    aircraft_with_spans = ["busy0", "busy1", "steady", "", "absent"]
    spans_df = create_df(
        spark,
        [
            dict(zip(SPAN_SCHEMA.names, (icao24, *span)))
            for icao24 in aircraft_with_spans
            for span in bounds
        ],
        SPAN_SCHEMA,
    )
    expected = [
        (
            icao24,
            time,
            next(
                (
                    start
                    for start, end in bounds
                    if icao24 in aircraft_with_spans and start <= time <= end
                ),
                None,
            ),
        )
        for icao24, history in histories.items()
        for time, _ in history
    ]
    assert_same_rows(
        sequences.with_span(rows, spans_df).select(
            "icao24", "event_time", "span.start"
        ),
        expected,
    )
