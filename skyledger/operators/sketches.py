"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    dayofmonth,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
    weekday,
    xxhash64,
)

from skyledger.functions.epoch import epoch_day_to_date, utc_date
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.cleaning import normalise_reports, timed

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

MOTION_MEASURES = ("velocity", "baro_altitude", "vertical_rate")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Per-task sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def daily_aircraft_sketches(reports: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of aircraft addresses per UTC day and country.

    Duplicates do not affect a sketch, so reports need no deduplication. Addresses are hashed first,
    because the sketch would ignore an empty string.
    """
    daily_groups = normalise_reports(timed(reports)).groupBy(
        utc_date("event_time").alias("event_date"), "origin_country"
    )
    return daily_groups.agg(
        hll_sketch_agg(xxhash64("icao24"), REGISTER_BITS).alias("sketch")
    )


def estimate_active_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country by day, week (starting Monday) and month, using only daily sketches.

    A day may have several sketches, so sketches of late-arriving reports can be appended to the table.
    """
    epoch_day = unix_date("event_date")
    period_starts = {
        "day": epoch_day,
        "week": epoch_day - weekday("event_date"),
        "month": epoch_day - dayofmonth("event_date") + 1,
    }
    periods = [
        struct(
            lit(grain).alias("grain"), epoch_day_to_date(start).alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    exploded_df = sketches.select(inline(array(*periods)), "origin_country", "sketch")
    return exploded_df.groupBy("grain", "period_start", "origin_country").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_aircraft")
    )


def motion_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of airborne speed, altitude and vertical rate per country."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(finite_or_null(name)).alias("value_count"),
            percentile_approx(
                finite_or_null(name), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in MOTION_MEASURES
    ]
    airborne_df = timed(observations).filter(~col("on_ground"))
    country_summaries = airborne_df.groupBy("origin_country").agg(
        array(*summaries).alias("summaries")
    )
    measures = country_summaries.select("origin_country", inline("summaries")).filter(
        col("value_count") > 0
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return measures.select("origin_country", "measure", "value_count", *quantile_cols)


def frequent_callsigns(reports: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every callsign with a frequency of at least ``min_support``, and none below half of that.

    Frequencies are relative to the reports with a non-empty callsign. A frequent-items sketch with ``m``
    counters has a count error of at most ``3.5 / m`` of the rows. The sketch is sized to keep that under
    a quarter of ``min_support``, and the filter threshold is three quarters of ``min_support``.
    """
    num_counters = round(16 / min_support)
    callsigns = normalise_reports(reports.select("callsign")).filter(
        col("callsign") != ""
    )
    merge_groups = callsigns.withColumn(
        "merge_group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("merge_group")
    partial_sketches = merge_groups.agg(
        count("*").alias("rows"),
        call_function(
            "approx_top_k_accumulate", col("callsign"), lit(num_counters)
        ).alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine sketches over empty input.
    merged_df = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_support))
    )
    frequent_items = merged_df.select("rows", inline(top_k)).filter(
        col("count") >= col("rows") * (0.75 * min_support)
    )
    return frequent_items.select(
        col("item").alias("callsign"), col("count").alias("approx_rows")
    )
