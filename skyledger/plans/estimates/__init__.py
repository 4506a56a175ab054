"""Sketch-based approximations and ML models. Models train on data before ``cutoff`` and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import altitude, forecast, landing_time, phases
from skyledger.operators import sketches
from skyledger.plans import inputs

CUTOFF = int(datetime(2024, 11, 1, tzinfo=UTC).timestamp())


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day and country, then use them to estimate distinct aircraft per day, week and month."""
    table = inputs.create_warehouse(spark).aircraft_sketches
    table.replace(
        sketches.daily_aircraft_sketches(inputs.valid_reports(spark, data_dir))
    )
    return sketches.estimate_active_aircraft(table.read())


def approx_motion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of speed, altitude and climb rate per country."""
    fields = ["origin_country", "on_ground", *sketches.MOTION_MEASURES]
    return sketches.motion_quantiles(inputs.observations(spark, data_dir, fields))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns that appear in at least 0.1% of valid events, without counting every callsign."""
    return sketches.frequent_callsigns(inputs.valid_reports(spark, data_dir))


def estimate_geo_altitude(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Estimate geometric altitude from pressure altitude and latitude; return estimated and reported values."""
    return altitude.estimate_geo_altitude(
        inputs.observations(spark, data_dir, altitude.ALTITUDE_FIELDS), cutoff
    )


def cluster_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne observations into five flight phases."""
    return phases.cluster_flight_phases(
        inputs.observations(spark, data_dir, phases.PHASE_FIELDS)
    )


def predict_time_to_landing(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Return the predicted and actual seconds to landing for each descending aircraft."""
    observations = inputs.observations(spark, data_dir, landing_time.DESCENT_FIELDS)
    return landing_time.predict_time_to_landing(observations, cutoff)


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly observation counts per country over a four-day horizon."""
    return forecast.forecast_hourly_traffic(
        inputs.observations(spark, data_dir, ["origin_country"]), cutoff
    )
