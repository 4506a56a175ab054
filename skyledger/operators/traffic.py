"""Traffic aggregations by day, country and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    rank,
    sequence,
)

from skyledger.functions.epoch import DAY, epoch_day_to_date, period_number, utc_date
from skyledger.functions.geo import grid_cell
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.cleaning import timed
from skyledger.operators.dashboard import merge_partial_means, partial_mean_aggregates

# Aggregation levels of a cube over (day, country), indexed by grouping ID.
ROLLUP_LEVELS = ["day_country", "day", "country", "all"]
ROLLING_DAYS = 7
ALTITUDE_BAND_METRES = 1000


def traffic_rollup(observations: DataFrame) -> DataFrame:
    """Compute dashboard metrics at each filter level, since distinct counts and means are not additive.

    Observations are pre-aggregated to one row per day, country and aircraft before the cube.
    """
    pre_aggregated = observations.groupBy(
        utc_date("event_time").alias("event_date"), "origin_country", "icao24"
    ).agg(
        count("*").alias("observations"),
        *partial_mean_aggregates("velocity", finite_or_null("velocity")),
        *partial_mean_aggregates("altitude", finite_or_null("baro_altitude")),
    )
    metrics = {
        "total_observations": F.sum("observations"),
        "active_aircraft": count_distinct("icao24"),
        "avg_velocity": merge_partial_means("velocity"),
        "avg_altitude": merge_partial_means("altitude"),
    }
    cube = pre_aggregated.cube("event_date", "origin_country").agg(
        get(lit(ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return cube.select("level", "event_date", "origin_country", *metrics)


def rolling_active_aircraft(reports: DataFrame) -> DataFrame:
    """Count daily active, rolling seven-day active, new and returning aircraft for each day with traffic.

    Each active day of an aircraft is exploded into a range that ends before its next active day and spans
    at most a week. The ranges never overlap, so a plain count gives the rolling distinct count.
    """
    active_days = (
        timed(reports)
        .select("icao24", period_number("event_time", DAY).alias("day"))
        .distinct()
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("day")
    day = col("day")
    day_ranges = active_days.select(
        "day",
        lag("day").over(aircraft_window).alias("previous_day"),
        (least(lead("day").over(aircraft_window), day + ROLLING_DAYS) - 1).alias(
            "counts_until"
        ),
    )
    exploded_days = day_ranges.withColumn(
        "counted_day", explode(sequence("day", "counts_until"))
    )
    is_active = day == col("counted_day")
    daily_counts = exploded_days.groupBy(
        epoch_day_to_date("counted_day").alias("event_date")
    ).agg(
        count_if(is_active).alias("active_aircraft"),
        count("*").alias("active_7_days"),
        count_if(is_active & col("previous_day").isNull()).alias("new_aircraft"),
        count_if(is_active & (col("previous_day") == day - 1)).alias(
            "returning_aircraft"
        ),
    )
    return daily_counts.filter(col("active_aircraft") > 0)


def country_daily_ranking(observations: DataFrame) -> DataFrame:
    """Rank countries by daily active aircraft, with observation share and day-over-day change in aircraft."""
    with_country = timed(observations).filter(col("origin_country").isNotNull())
    totals = with_country.groupBy(
        period_number("event_time", DAY).alias("day"), "origin_country"
    ).agg(count("*").alias("points"), count_distinct("icao24").alias("active_aircraft"))
    day_window = Window.partitionBy("day")
    previous_day_window = (
        Window.partitionBy("origin_country").orderBy("day").rangeBetween(-1, -1)
    )
    previous_day_aircraft = coalesce(
        F.max("active_aircraft").over(previous_day_window), lit(0)
    )
    return totals.select(
        epoch_day_to_date("day").alias("event_date"),
        "origin_country",
        "active_aircraft",
        rank().over(day_window.orderBy(desc("active_aircraft"))).alias("day_rank"),
        (col("points") / F.sum("points").over(day_window)).alias("observation_share"),
        (col("active_aircraft") - previous_day_aircraft).alias("aircraft_change"),
    )


def traffic_density_grid(observations: DataFrame) -> DataFrame:
    """Aggregate airborne observations, distinct aircraft and mean speed per one-degree cell and altitude band."""
    airborne = timed(observations).filter(~col("on_ground"))
    return airborne.groupBy(
        grid_cell(col("latitude"), 1).alias("lat_cell"),
        grid_cell(col("longitude"), 1).alias("lon_cell"),
        floor(finite_or_null("baro_altitude") / ALTITUDE_BAND_METRES).alias(
            "altitude_band"
        ),
    ).agg(
        count("*").alias("observations"),
        count_distinct("icao24").alias("aircraft"),
        avg(finite_or_null("velocity")).alias("avg_velocity"),
    )
