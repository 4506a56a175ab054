"""Queries for the traffic dashboard's KPI cards, charts and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
)

from skyledger.functions.epoch import DAY, HOUR, valid_epoch_or_null, period_start
from skyledger.operators.cleaning import (
    is_valid,
    get_latest_reports,
    normalise_reports,
    timed,
)
from skyledger.operators.keyed import aggregate_tables_by_key
from skyledger.schemas import (
    EVENT_SCHEMA,
    ENRICHED_POSITION_SCHEMA,
    OBSERVATION_KEY,
    POSITION_SCHEMA,
)

GRAINS = {"day": DAY, "hour": HOUR}
RECENT_ROWS = 20
RECENT_OBSERVATION_COLUMNS = (
    "icao24",
    "callsign",
    "origin_country",
    "event_timestamp",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
)


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count, in a column named after its keyword argument."""
    return aggregate_tables_by_key(
        [], **{name: (df, count("*")) for name, df in tables.items()}
    )


def stage_counts(events: DataFrame) -> DataFrame:
    """Return a single row with the row counts of the tables derived from ``events``, in one pass over the keys."""
    per_key = events.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("events"), bool_or(is_valid()).alias("valid")
    )
    per_aircraft = per_key.groupBy("icao24").agg(
        F.sum("events").alias("events"), count_if("valid").alias("observed")
    )
    observation_count = coalesce(F.sum("observed"), lit(0))
    return per_aircraft.agg(
        coalesce(F.sum("events"), lit(0)).alias("total_events"),
        observation_count.alias("silver_events"),
        observation_count.alias("total_positions"),
        count_if(col("observed") > 0).alias("total_aircraft"),
    )


def compute_kpis(observations: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the five dashboard KPIs, overall or grouped by the ``per`` columns.

    Pre-aggregating by aircraft and country keeps the two distinct counts cheap.
    """
    partial_aggs = observations.groupBy(*per, "icao24", "origin_country").agg(
        count("*").alias("observations"),
        *partial_mean_aggregates("velocity", col("velocity")),
        *partial_mean_aggregates("altitude", col("baro_altitude")),
    )
    return partial_aggs.groupBy(*per).agg(
        coalesce(F.sum("observations"), lit(0)).alias("total_observations"),
        count_distinct("icao24").alias("active_aircraft"),
        count_distinct("origin_country").alias("countries_represented"),
        F.round(merge_partial_means("velocity"), 2).alias("avg_velocity"),
        F.round(merge_partial_means("altitude"), 2).alias("avg_altitude"),
    )


def partial_mean_aggregates(name: str, value: Column) -> tuple[Column, Column]:
    """Return the sum and count aggregates that ``merge_partial_means`` rolls up into a mean at a coarser grain."""
    return F.sum(value).alias(f"{name}_sum"), count(value).alias(f"{name}_count")


def merge_partial_means(name: str) -> Column:
    """Compute the mean from ``partial_mean_aggregates`` columns, or null if there are no values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def observations_over_time(observations: DataFrame) -> DataFrame:
    """Count observations per UTC day and hour. Daily totals are rolled up from the hourly counts."""
    hourly = (
        timed(observations)
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .count()
    )
    buckets = [
        struct(
            lit(grain).alias("grain"),
            timestamp_seconds(period_start("hour", seconds)).alias("bucket_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    exploded = hourly.select(inline(array(*buckets)), "count")
    return exploded.groupBy("grain", "bucket_start").agg(
        F.sum("count").alias("total_observations")
    )


def top_countries_by_aircraft(observations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the countries with the most distinct aircraft, breaking ties alphabetically."""
    return _top_countries(
        observations, "active_aircraft", count_distinct("icao24"), limit
    )


def top_countries_by_observations(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by ``total_observations`` (e.g. from daily metrics), breaking ties alphabetically."""
    return _top_countries(
        totals, "total_observations", F.sum("total_observations"), limit
    )


def country_totals(observations: DataFrame) -> DataFrame:
    """Compute ``total_observations`` per country, for use when no metrics table is available."""
    return observations.groupBy("origin_country").agg(
        count("*").alias("total_observations")
    )


def top_metrics(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top metrics rows, ordered by latest date, then most aircraft, then country."""
    order = (
        desc("event_date"),
        desc("active_aircraft"),
        asc_nulls_last("origin_country"),
    )
    return metrics.orderBy(*order).limit(limit)


def latest_positions(reports: DataFrame) -> DataFrame:
    """Return each aircraft's latest position, callsign and country from observations or valid reports."""
    return normalise_reports(
        get_latest_reports(reports.select(*EVENT_SCHEMA.names))
    ).select(*ENRICHED_POSITION_SCHEMA.names)


def recent_observations(observations: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the most recent observations across all aircraft."""
    return _most_recent(observations, limit).select(*RECENT_OBSERVATION_COLUMNS)


def recent_positions(positions: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the most recent positions across all aircraft, from the positions table or from observations."""
    return _most_recent(positions, limit).select(*POSITION_SCHEMA.names)


def filter_latest_event_times(
    reports: DataFrame, limit: int = RECENT_ROWS
) -> DataFrame:
    """Filter reports to the latest ``limit`` distinct event times.

    Only these reports need deduplicating to find the ``limit`` most recent rows.
    """
    event_time = valid_epoch_or_null("event_time")
    latest_times = (
        reports.select(event_time.alias("time"))
        .distinct()
        .orderBy(desc("time"))
        .limit(limit)
    )
    return reports.join(
        broadcast(latest_times), event_time.eqNullSafe(col("time")), "left_semi"
    )


def _most_recent(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest rows, breaking ties by ``icao24``. Ties are common because a poll's rows share a timestamp."""
    invalid_time_order = [desc("event_time")] if "event_time" in df.columns else []
    return df.orderBy(
        desc("event_timestamp"), asc("icao24"), *invalid_time_order
    ).limit(limit)


def _top_countries(
    observations: DataFrame, metric_name: str, agg_expr: Column, limit: int
) -> DataFrame:
    with_country = observations.filter(col("origin_country").isNotNull())
    totals = with_country.groupBy("origin_country").agg(agg_expr.alias(metric_name))
    return totals.orderBy(desc(metric_name), "origin_country").limit(limit)
