from skyledger.functions.epoch import DAY, HOUR
from skyledger.operators.cleaning import normalise_reports
from skyledger.plans import inputs, live
from skyledger.schemas import LANDED_EVENT_SCHEMA
from skyledger.streaming.bounded_dedup import append_recent_observations
from skyledger.streaming.replay import split_into_arrival_batches
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    at,
    event,
    create_df,
    select,
    collect_sorted_tuples,
)

KEYS_WITHIN_WATERMARK_SQL = """
    SELECT DISTINCT event_time, icao24 FROM timed_reports
    QUALIFY event_time > max(event_time) OVER (ORDER BY landed_at) - 3600
"""


def test_emits_one_intact_report_per_key_within_watermark(spark, data_dir):
    rows = collect_sorted_tuples(live.stream_bounded_dedup(spark, data_dir))
    keys = {row[:2] for row in rows}
    assert len(keys) == len(rows)
    assert keys >= {
        tuple(key.values()) for key in select(data_dir, KEYS_WITHIN_WATERMARK_SQL)
    }
    reports = normalise_reports(
        inputs.valid_reports(spark, data_dir).drop("landed_at")
    ).dropna(subset="event_timestamp")
    assert set(map(repr, rows)) <= set(map(repr, collect_sorted_tuples(reports)))


def test_dedup_state_persists_across_restarts_until_evicted_by_watermark(spark):
    warehouse = inputs.create_warehouse(spark)

    def ingest_and_count_state_rows(*offsets):
        warehouse.raw.append(create_df(spark, map(event, offsets)))
        events = warehouse.raw.stream()
        query = append_recent_observations(
            events, warehouse.observations, warehouse.checkpoints, "2 hours"
        )
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert ingest_and_count_state_rows(0, 0, 60) == 2
    assert ingest_and_count_state_rows(60, -HOUR - 60, DAY) == 1
    assert ingest_and_count_state_rows(0, 30, DAY, DAY + 1) == 2
    expected = [
        (MIDNIGHT_EPOCH_SECONDS + offset,)
        for offset in (0, 60, -HOUR - 60, DAY, DAY + 1)
    ]
    assert_same_rows(warehouse.observations.read().select("event_time"), expected)


def test_outlier_arrival_time_does_not_skew_batch_sizes(spark):
    events = [
        event(landed_at=at(time))
        for time in (0, *range(MIDNIGHT_EPOCH_SECONDS, MIDNIGHT_EPOCH_SECONDS + 89))
    ]
    sizes = [
        batch.count()
        for batch in split_into_arrival_batches(
            create_df(spark, events, LANDED_EVENT_SCHEMA), 3
        )
    ]
    assert sum(sizes) == 90 and max(sizes) < 33
