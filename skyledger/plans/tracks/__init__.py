"""Aircraft track analysis: flights, anomalies, close encounters, resampling and simplification."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import flights, safety, shared_addresses, simplify, tracks
from skyledger.plans import inputs


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight legs with times, endpoints, callsign, maximum altitude and distance."""
    return flights.flight_legs(inputs.observations(spark, data_dir, flights.LEG_FIELDS))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings from ``on_ground`` transitions."""
    return flights.takeoffs_and_landings(
        inputs.observations(spark, data_dir, flights.FLIGHT_FIELDS)
    )


def aircraft_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airborne time and distance flown per aircraft and day."""
    return flights.daily_usage(
        inputs.observations(spark, data_dir, flights.FLIGHT_FIELDS)
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that imply an impossible speed, indicating glitches, spoofing or a shared ICAO address."""
    return tracks.position_jumps(
        inputs.observations(spark, data_dir, tracks.COORDINATE_FIELDS)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of feed coverage gaps for airborne aircraft."""
    return tracks.coverage_gaps(
        inputs.observations(spark, data_dir, tracks.STATE_FIELDS)
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned one-minute intervals."""
    return tracks.resample_tracks(
        inputs.observations(spark, data_dir, tracks.PATH_FIELDS)
    )


def airspace_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the latest positions at 15-minute intervals."""
    return tracks.airspace_replay(inputs.valid_reports(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a 500-metre tolerance and return the retained points."""
    return simplify.simplify_tracks(
        inputs.observations(spark, data_dir, tracks.COORDINATE_FIELDS)
    )


def find_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses shared by multiple aircraft, based on repeated conflicts between simultaneous positions."""
    return shared_addresses.shared_addresses(inputs.valid_reports(spark, data_dir))


def split_shared_address_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports from shared ICAO addresses into one track per aircraft."""
    return shared_addresses.split_shared_addresses(
        inputs.valid_reports(spark, data_dir)
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft pairs less than 5 km apart horizontally and 300 m vertically in the same poll."""
    return safety.close_encounters(
        inputs.observations(spark, data_dir, safety.ENCOUNTER_FIELDS)
    )


def emergency_squawk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an aircraft transmitted an emergency squawk code."""
    return safety.emergency_episodes(inputs.valid_reports(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an aircraft flew at least one full circle."""
    return safety.holding_patterns(
        inputs.observations(spark, data_dir, safety.HOLDING_FIELDS)
    )
