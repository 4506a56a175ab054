"""Data marts built from observations: positions, daily metrics and the aircraft dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    octet_length,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from skyledger.functions.epoch import DAY, period_number, utc_date
from skyledger.operators.cleaning import get_latest_reports, normalise_reports
from skyledger.operators.keyed import keep_first_per_key
from skyledger.schemas import AIRCRAFT_SCHEMA, POSITION_SCHEMA, SIGHTING_SCHEMA
from skyledger.scratch import truncate_lineage

AVERAGED_FIELDS = ("baro_altitude", "geo_altitude", "velocity")
METRIC_FIELDS = ("origin_country", *AVERAGED_FIELDS)
ATTRIBUTES = ("callsign", "origin_country")

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 96


def positions(observations: DataFrame) -> DataFrame:
    """Select the key and motion columns of each observation."""
    return observations.select(*POSITION_SCHEMA.names)


def daily_metrics(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute observation and distinct aircraft counts, averages and any ``extra_aggs`` per UTC day and country.

    Averages are rounded to two decimals. Null days and countries form their own groups. Spark partitions
    the distinct count by aircraft, so a dominant country does not cause skew.
    """
    return observations.groupBy(
        utc_date("event_time").alias("event_date"), "origin_country"
    ).agg(
        count("*").alias("total_observations"),
        count_distinct("icao24").alias("active_aircraft"),
        *(F.round(avg(name), 2).alias(f"avg_{name}") for name in AVERAGED_FIELDS),
        *extra_aggs,
    )


def aircraft(reports: DataFrame) -> DataFrame:
    """Return one row per ``icao24`` with the callsign and country of its latest observation, even if they are null.

    Accepts observations or valid reports that have not been deduplicated; the result is the same.
    """
    latest_reports = get_latest_reports(reports.select(*SIGHTING_SCHEMA.names))
    return normalise_reports(latest_reports).select(*AIRCRAFT_SCHEMA.names)


def repair_dimension(dimension: DataFrame) -> DataFrame:
    """Drop null ``icao24`` keys and deduplicate a stored dimension, keeping the greatest callsign, then country."""
    valid_rows = dimension.filter(col("icao24").isNotNull())
    return keep_first_per_key(
        valid_rows, ["icao24"], [desc(name) for name in ATTRIBUTES]
    )


def upsert_dimension(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Repair the existing dimension and upsert ``updates``, which must have one row per ``icao24``.

    ``outcome`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    before = repair_dimension(existing).select(
        "icao24", struct(*ATTRIBUTES).alias("before")
    )
    after = updates.select("icao24", struct(*ATTRIBUTES).alias("after"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("after") != col("before"), "updated")
        .otherwise("unchanged")
    )
    merged_attributes = coalesce("after", "before")
    return before.join(after, "icao24", "full").select(
        "icao24",
        *(merged_attributes[name].alias(name) for name in ATTRIBUTES),
        outcome.alias("outcome"),
    )


def join_aircraft_dimension(
    facts: DataFrame, dimension: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Enrich positions with the dimension's callsign and country; both are null for an unmatched ``icao24``.

    The dimension's size is estimated first. Up to ``broadcast_limit`` bytes, it is broadcast to avoid
    shuffling the positions. Otherwise the join key is salted with the day, which reduces skew from
    hot keys at the cost of one dimension row per aircraft and day flown.
    """
    dimension = truncate_lineage(dimension)
    row_bytes = octet_length(concat_ws("", *AIRCRAFT_SCHEMA.names)) + ROW_OVERHEAD_BYTES
    if (dimension.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit:
        return facts.join(broadcast(dimension), "icao24", "left")

    day = period_number(unix_seconds("event_timestamp"), DAY)
    salted = facts.withColumn("salt", coalesce(day, xxhash64(*facts.columns)))
    lookup = salted.select("icao24", "salt").distinct().join(dimension, "icao24")
    return salted.join(lookup, ["icao24", "salt"], "left").drop("salt")
