"""Time-to-landing prediction for descending aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, sqrt

from skyledger.functions.epoch import HOUR
from skyledger.functions.numbers import clamp, finite_or_null, is_finite
from skyledger.models.altitude import ALTITUDE_RANGE_METRES
from skyledger.models.regression import fit_robust
from skyledger.operators.flights import (
    FLIGHT_FIELDS,
    airborne_segments,
    points_with_ground_status,
)
from skyledger.operators.sequences import with_span
from skyledger.scratch import materialise

DESCENT_FIELDS = (*FLIGHT_FIELDS, "baro_altitude", "vertical_rate")
DESCENT_RATE = -1.0
ERROR_SCALE_SECONDS = 60.0


def extract_descents(observations: DataFrame) -> DataFrame:
    """Return descending airborne points with ``actual_seconds`` to landing, null if no landing was observed."""
    track = materialise(points_with_ground_status(observations, *DESCENT_FIELDS))
    landed = airborne_segments(track).filter(isnotnull("arrival"))
    spans = landed.select(
        "icao24",
        col("airborne_from").alias("start"),
        col("arrival.event_time").alias("end"),
    )
    descending = track.filter(
        ~col("on_ground")
        & is_finite("baro_altitude")
        & (finite_or_null("vertical_rate") < DESCENT_RATE)
    )
    samples = descending.select(
        "icao24", "event_time", "baro_altitude", "vertical_rate"
    )
    actual_seconds = col("span.end") - col("event_time")
    return with_span(samples, spans).select(
        *samples.columns, actual_seconds.alias("actual_seconds")
    )


def predict_time_to_landing(observations: DataFrame, cutoff: int) -> DataFrame:
    """Train on descents that landed before ``cutoff`` (epoch seconds) and predict for points at or after it.

    Each prediction uses only the point's own altitude and descent rate. The regression is robust, so
    flights that entered a holding pattern do not inflate the estimates for other flights.
    """
    samples = materialise(extract_descents(observations))
    altitude = clamp("baro_altitude", 0.0, ALTITUDE_RANGE_METRES[1])
    baseline_seconds = clamp(altitude / -col("vertical_rate"), 0.0, HOUR)
    fitted_seconds = fit_robust(
        samples.filter(col("event_time") + col("actual_seconds") < cutoff),
        label=col("actual_seconds"),
        features=[baseline_seconds, sqrt(baseline_seconds), altitude, sqrt(altitude)],
        guess=baseline_seconds,
        scale=ERROR_SCALE_SECONDS,
    )
    predicted = greatest(fitted_seconds, lit(0.0)).alias("predicted_seconds")
    return samples.filter(col("event_time") >= cutoff).select(
        "icao24", "event_time", "actual_seconds", predicted
    )
