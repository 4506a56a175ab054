"""Tests that sketch estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt, when

from skyledger.functions.epoch import DAY
from skyledger.operators import sketches
from skyledger.plans import estimates
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    collect_dicts,
    select,
    collect_sorted_tuples,
)


def assert_frequency_estimates(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    assert all(exact_counts[name] >= 0.0005 * total for name in estimated_counts)
    assert all(
        abs(estimate - exact_counts[name]) <= 0.0005 * total
        for name, estimate in estimated_counts.items()
    )


def test_active_aircraft(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT grain, date_trunc(grain, event_timestamp)::DATE, trim(origin_country, ' '), count(DISTINCT icao24)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM timed_reports) GROUP BY ALL""",
    )
    exact_counts = {tuple(key): count for *key, count in map(dict.values, exact_rows)}
    estimated_counts = {
        tuple(key): count
        for *key, count in collect_sorted_tuples(
            estimates.approx_active_aircraft(spark, data_dir)
        )
    }
    assert estimated_counts.keys() == exact_counts.keys()
    for key, estimate in estimated_counts.items():
        assert estimate >= 1 and abs(estimate - exact_counts[key]) <= max(
            2, 0.05 * exact_counts[key]
        )


def test_high_cardinality_sketches_stay_small_and_count_distinct_aircraft(spark):
    day = col("id") % 3
    reports_df = spark.range(300_000).select(
        (MIDNIGHT_EPOCH_SECONDS + day * DAY).alias("event_time"),
        F.hex(floor(col("id") / 3) + day * 50_000).alias("icao24"),
        lit("X").alias("origin_country"),
    )
    daily_sketches_df = sketches.daily_aircraft_sketches(reports_df)
    assert all(len(row["sketch"]) < 17_000 for row in collect_dicts(daily_sketches_df))
    for row in collect_dicts(sketches.estimate_active_aircraft(daily_sketches_df)):
        assert math.isclose(
            row["approx_aircraft"],
            100_000 if row["grain"] == "day" else 200_000,
            rel_tol=0.05,
        )


def test_motion_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for point in select(data_dir, "SELECT * FROM track_points WHERE NOT on_ground"):
        for measure in sketches.MOTION_MEASURES:
            if point[measure] is not None and math.isfinite(point[measure]):
                groups[point["origin_country"], measure].append(point[measure])
    rows = collect_dicts(estimates.approx_motion_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row["origin_country"], row["measure"]])
        assert row["value_count"] == len(values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_callsigns(spark, data_dir):
    sql = "SELECT upper(trim(callsign, ' ')) AS name, count(*) AS n FROM valid_reports WHERE name <> '' GROUP BY ALL"
    exact_counts = {row["name"]: row["n"] for row in select(data_dir, sql)}
    assert_frequency_estimates(
        dict(
            collect_sorted_tuples(estimates.approx_frequent_callsigns(spark, data_dir))
        ),
        exact_counts,
    )


def test_frequent_callsigns_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    # Callsign k occurs 2k + 1 times, so the counts span both frequency thresholds. All other callsigns occur once.
    repeated_callsign = floor(sqrt(row_id / 4))
    callsign = (
        when(row_id % 4 == 0, repeated_callsign).otherwise(-row_id).cast("string")
    )
    reports_df = spark.range(400_000, numPartitions=8).select(
        callsign.alias("callsign")
    )
    exact_counts = reports_df.groupBy("callsign").count().toArrow().to_pydict()
    estimated_counts = dict(
        collect_sorted_tuples(sketches.frequent_callsigns(reports_df))
    )
    assert len(estimated_counts) > 100
    assert_frequency_estimates(
        estimated_counts, dict(zip(exact_counts["callsign"], exact_counts["count"]))
    )
