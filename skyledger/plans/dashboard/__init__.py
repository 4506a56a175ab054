"""Dashboard metrics, traffic statistics and table previews."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning, dashboard, marts, traffic
from skyledger.operators.tracks import STATE_FIELDS
from skyledger.plans import inputs
from skyledger.schemas import EVENT_SCHEMA

KPI_FIELDS = ("origin_country", "velocity", "baro_altitude")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard KPIs: observations, aircraft, countries, mean speed and mean altitude."""
    return dashboard.compute_kpis(inputs.observations(spark, data_dir, KPI_FIELDS))


def observations_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per UTC day and per UTC hour."""
    return dashboard.observations_over_time(
        inputs.observations(spark, data_dir, fields=())
    )


def top_countries_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by distinct aircraft count."""
    return dashboard.top_countries_by_aircraft(
        inputs.observations(spark, data_dir, ["origin_country"])
    )


def top_countries_by_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by observation count."""
    totals = dashboard.country_totals(
        inputs.observations(spark, data_dir, ["origin_country"])
    )
    return dashboard.top_countries_by_observations(totals)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest position with its callsign and country."""
    return dashboard.latest_positions(inputs.valid_reports(spark, data_dir))


def positions_with_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position with the current callsign and country from the aircraft dimension."""
    positions = marts.positions(inputs.observations(spark, data_dir))
    return marts.join_aircraft_dimension(
        positions, marts.aircraft(inputs.valid_reports(spark, data_dir))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events and the observations, positions and aircraft derived from them."""
    return dashboard.stage_counts(inputs.raw_events(spark, data_dir))


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent observations."""
    return dashboard.recent_observations(_latest_observations(spark, data_dir))


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent positions."""
    return dashboard.recent_positions(_latest_observations(spark, data_dir))


def leading_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 metrics rows, ordered by date and then aircraft count, both descending."""
    return dashboard.top_metrics(
        marts.daily_metrics(inputs.observations(spark, data_dir, marts.METRIC_FIELDS))
    )


def preview_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw events, as delivered."""
    return inputs.raw_events(spark, data_dir).select(*EVENT_SCHEMA.names).limit(10)


def preview_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the aircraft dimension, ordered by ICAO address."""
    return (
        marts.aircraft(inputs.valid_reports(spark, data_dir))
        .orderBy("icao24")
        .limit(20)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics by day and country, by day, by country and overall."""
    return traffic.traffic_rollup(inputs.observations(spark, data_dir, KPI_FIELDS))


def rolling_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling seven-day active, new and returning aircraft."""
    return traffic.rolling_active_aircraft(inputs.valid_reports(spark, data_dir))


def country_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by daily active aircraft, with observation share and day-over-day change in aircraft."""
    return traffic.country_daily_ranking(
        inputs.observations(spark, data_dir, ["origin_country"])
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of airborne traffic by one-degree cell and altitude band."""
    return traffic.traffic_density_grid(
        inputs.observations(spark, data_dir, [*STATE_FIELDS, "velocity"])
    )


def _latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.observations(
        dashboard.filter_latest_event_times(inputs.valid_reports(spark, data_dir))
    )
