"""Estimate geometric altitude for aircraft that only report pressure altitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.functions.numbers import clamp, is_finite
from skyledger.models.regression import fit_robust
from skyledger.operators.cleaning import select_track_points
from skyledger.scratch import materialise

ALTITUDE_FIELDS = ("latitude", "baro_altitude", "on_ground", "geo_altitude")
ALTITUDE_RANGE_METRES = (-1_000.0, 20_000.0)
CORRECTION_SCALE_METRES = 200.0


def estimate_geo_altitude(observations: DataFrame, cutoff: int) -> DataFrame:
    """Train on airborne points before ``cutoff`` (epoch seconds) and estimate altitude for those at or after it.

    Pressure altitude assumes a standard atmosphere. Real air is warmer towards the equator, so the
    correction is modelled as altitude times a polynomial in absolute latitude.
    """
    is_valid = ~col("on_ground") & is_finite("baro_altitude")
    airborne = materialise(
        select_track_points(observations, *ALTITUDE_FIELDS).filter(is_valid)
    )
    altitude = clamp("baro_altitude", *ALTITUDE_RANGE_METRES)
    abs_latitude = F.abs("latitude")
    correction = fit_robust(
        airborne.filter((col("event_time") < cutoff) & is_finite("geo_altitude")),
        label=col("geo_altitude") - col("baro_altitude"),
        features=[
            altitude,
            abs_latitude,
            altitude * abs_latitude,
            altitude * abs_latitude * abs_latitude,
        ],
        guess=lit(0.0),
        scale=CORRECTION_SCALE_METRES,
    )
    estimate = (col("baro_altitude") + correction).alias("estimated_geo_altitude")
    return airborne.filter(col("event_time") >= cutoff).select(
        "icao24", "event_time", "geo_altitude", estimate
    )
