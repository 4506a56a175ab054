from pyspark.sql.functions import count

from skyledger.operators import keyed
from skyledger.schemas import OBSERVATION_KEY
from skyledger.session import default_settings
from tests.support import assert_same_rows, event, create_df


def test_prefilters_only_when_key_count_is_within_broadcast_limit(spark):
    events = create_df(spark, [event(0), event(1), event(None)])
    keys = create_df(spark, [event(1), event(None)])
    assert_same_rows(keyed.prefilter_by_keys(events, keys, OBSERVATION_KEY, 2), keys)
    assert (
        keyed.prefilter_by_keys(
            events, keys, OBSERVATION_KEY, keyed.BROADCAST_LIMIT_KEYS + 1
        )
        is events
    )


def test_aggregate_tables_keeps_null_key_and_fills_missing_counts_with_zero(spark):
    left = create_df(spark, [event(0), event(1), event(0, None)])
    right = create_df(spark, [event(0, None), event(0, "b2")])
    actual = keyed.aggregate_tables_by_key(
        ["icao24"], left=(left, count("*")), right=(right, count("*"))
    )
    assert_same_rows(actual, [("a1", 2, 0), ("b2", 0, 1), (None, 1, 1)])


def test_groups_stay_complete_and_sorted_across_arrow_batch_boundaries(spark):
    def concat_event_times(pdf):
        times_by_group = pdf.groupby(["group", "icao24"])["event_time"].agg(
            lambda times: " ".join(map(str, times % 100))
        )
        return times_by_group.reset_index()[["icao24", "event_time"]]

    group_sizes = {
        f"a{index}": size for index, size in enumerate([4, 4, 1, 1, 17, 2, 8, 3, 1] * 3)
    }
    events = create_df(
        spark,
        [
            event(offset, icao24)
            for icao24, size in group_sizes.items()
            for offset in reversed(range(size))
        ],
    )
    actual = keyed.apply_to_group_batches(
        events,
        ["icao24"],
        "event_time",
        concat_event_times,
        "icao24 string, event_time string",
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_same_rows(
            actual,
            [
                (icao24, " ".join(map(str, range(size))))
                for icao24, size in group_sizes.items()
            ],
        )
