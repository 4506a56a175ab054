"""Airfield, route and flight network analysis."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import corridors, shapes, unusual_flights
from skyledger.operators import flights, places
from skyledger.plans import inputs


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of ground positions."""
    return places.ground_sites(
        inputs.observations(spark, data_dir, flights.FLIGHT_FIELDS)
    )


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed flights, aircraft and mean duration per origin-destination pair."""
    return places.route_flows(_load_trips(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their centrality in the flight network."""
    return places.hub_rank(_load_trips(spark, data_dir))


def hops_from_busiest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of flights needed to reach each location from the busiest hub."""
    return places.hops_from_busiest_hub(_load_trips(spark, data_dir))


def score_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each completed flight for anomalies in path, altitude, speed or duration relative to its peers."""
    return unusual_flights.score_flights(_load_flight_shapes(spark, data_dir))


def discover_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similarly shaped flights into corridors, each with a representative path and traffic volume."""
    return corridors.route_corridors(_load_flight_shapes(spark, data_dir))


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.trips(inputs.observations(spark, data_dir, flights.FLIGHT_FIELDS))


def _load_flight_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.flight_shapes(
        inputs.observations(spark, data_dir, shapes.SHAPE_FIELDS)
    )
