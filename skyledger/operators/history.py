"""The history of each aircraft's callsign and country, as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, timestamp_seconds

from skyledger.operators.cleaning import select_track_points
from skyledger.operators.marts import ATTRIBUTES
from skyledger.operators.sequences import aggregate_runs, with_next


def attribute_history(observations: DataFrame) -> DataFrame:
    """Return one row per version of an aircraft's attributes. Reverting to earlier values starts a new version.

    A version is valid from its first point until the start of the next version, exclusive; ``valid_to``
    is null for the current version.
    """

    def is_unchanged(earlier: Column, later: Column) -> Column:
        return earlier["attributes"] == later["attributes"]

    points = select_track_points(observations, *ATTRIBUTES).select(
        "icao24", "event_time", struct(*ATTRIBUTES).alias("attributes")
    )
    versions = aggregate_runs(points, is_unchanged).select(
        "icao24", "first.event_time", "first.attributes.*", "points"
    )
    return with_next(versions).select(
        "icao24",
        timestamp_seconds("point.event_time").alias("valid_from"),
        timestamp_seconds("next.event_time").alias("valid_to"),
        *(f"point.{name}" for name in ATTRIBUTES),
        col("point.points").alias("observations"),
    )
