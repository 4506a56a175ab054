"""Seasonal forecast of hourly traffic, used as a baseline for detecting outages and surges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    weekday,
    when,
)

from skyledger.functions.epoch import HOUR, epoch_day_to_date, period_number
from skyledger.operators.cleaning import select_track_points
from skyledger.scratch import materialise

HOURS_PER_DAY = 24
SATURDAY = 5

# Smoothing kernel: the share of an hour's traffic assigned to the previous, current and next hour.
SMOOTHING_WEIGHTS = {-1: 0.2, 0: 0.6, 1: 0.2}
FULL_DAY_SHARE = 0.25


def forecast_hourly_traffic(
    observations: DataFrame,
    cutoff: int,
    hours: int = 96,
    full_day_share: float = FULL_DAY_SHARE,
) -> DataFrame:
    """Return forecast and actual observation counts per country and hour, starting at ``cutoff``.

    The forecast is the country's smoothed share of all historical traffic at that hour of the day,
    multiplied by the volume of a typical weekday or weekend day. Pooling days and countries averages out
    noise from individual flights. ``cutoff`` must be a whole hour in epoch seconds; only earlier points are fitted.

    A day with less than ``full_day_share`` of the typical volume is treated as incomplete. It contributes to the
    hourly profile but not to the daily level. Pass 0 to treat every day as complete.
    """
    if cutoff % HOUR:
        raise ValueError("The cutoff must be a whole hour")
    first_hour = cutoff // HOUR
    country_points = select_track_points(observations, "origin_country").filter(
        isnotnull("origin_country")
    )
    hourly = materialise(
        country_points.groupBy(
            "origin_country", period_number("event_time", HOUR).alias("hour")
        ).count()
    )
    history = hourly.filter(col("hour") < first_hour)

    weighted_counts = [
        struct(
            _hour_of_day(col("hour") + offset), (col("count") * weight).alias("credit")
        )
        for offset, weight in SMOOTHING_WEIGHTS.items()
    ]
    profile = history.select("origin_country", inline(array(*weighted_counts)))
    profile = profile.groupBy("origin_country", "hour_of_day").agg(
        F.sum("credit").alias("credit")
    )
    weekday_share, weekend_share = _day_shares(history, full_day_share)
    day_share = when(
        _is_weekend(period_number("hour", HOURS_PER_DAY)), weekend_share
    ).otherwise(weekday_share)

    horizon = explode(
        sequence(lit(first_hour).cast("bigint"), lit(first_hour + hours - 1))
    )
    grid = history.select("origin_country").distinct().withColumn("hour", horizon)
    return (
        grid.select("*", _hour_of_day(col("hour")))
        .join(profile, ["origin_country", "hour_of_day"], "left")
        .join(
            hourly.filter(col("hour") >= first_hour), ["origin_country", "hour"], "left"
        )
        .select(
            "origin_country",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            coalesce("count", lit(0)).alias("actual_observations"),
            (coalesce("credit", lit(0.0)) * day_share).alias("forecast_observations"),
        )
    )


def _day_shares(history: DataFrame, full_day_share: float) -> tuple[float, float]:
    """Return the volume of a typical weekday and weekend day as fractions of total historical traffic."""
    daily = history.groupBy(period_number("hour", HOURS_PER_DAY).alias("day")).agg(
        F.sum("count").alias("traffic")
    )
    traffic = col("traffic").cast("double")
    # Weight the mean by traffic so that the many days with only a few stray events do not pull it down.
    total, weighted_mean = daily.agg(
        F.sum(traffic), F.sum(traffic * traffic) / F.sum(traffic)
    ).first()
    if not total:
        return 0.0, 0.0
    is_weekend = _is_weekend(col("day"))
    means = [
        coalesce(avg(when(condition, traffic)), avg(traffic))
        for condition in (~is_weekend, is_weekend)
    ]
    weekday_mean, weekend_mean = (
        daily.filter(traffic >= full_day_share * weighted_mean).agg(*means).first()
    )
    return weekday_mean / total, weekend_mean / total


def _hour_of_day(hour: Column) -> Column:
    return pmod(hour, HOURS_PER_DAY).alias("hour_of_day")


def _is_weekend(day: Column) -> Column:
    return weekday(epoch_day_to_date(day)) >= SATURDAY
