"""Schemas and keys for the feed and the refined tables. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*fields: StructField, **extra_fields: DataType) -> StructType:
    """Build a schema from existing fields followed by new ones given as ``name=data_type``."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in extra_fields.items()),
        ]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# One row per aircraft report. Times are in epoch seconds, altitudes in metres and speeds in metres per second.
EVENT_SCHEMA = build_schema(
    event_time=LongType(),
    icao24=StringType(),
    callsign=StringType(),
    origin_country=StringType(),
    time_position=LongType(),
    last_contact=LongType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    baro_altitude=DoubleType(),
    on_ground=BooleanType(),
    velocity=DoubleType(),
    true_track=DoubleType(),
    vertical_rate=DoubleType(),
    geo_altitude=DoubleType(),
    squawk=StringType(),
)

# event_time comes first so sort comparisons short-circuit, even when many rows share an ICAO address.
OBSERVATION_KEY = ("event_time", "icao24")

POLL_RESPONSE_SCHEMA = build_schema(
    poll_id=LongType(),
    polled_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
MESSAGE_SCHEMA = build_schema(published_at=TimestampType(), payload=BinaryType())
DELIVERY_SCHEMA = build_schema(
    *build_schema(message_offset=LongType(), partition_id=LongType()), *MESSAGE_SCHEMA
)
LANDING_FILE_SCHEMA = build_schema(
    file_name=StringType(), landed_at=TimestampType(), file_text=StringType()
)
LANDED_EVENT_SCHEMA = build_schema(*EVENT_SCHEMA, landed_at=TimestampType())

OBSERVATION_SCHEMA = build_schema(
    *EVENT_SCHEMA,
    event_timestamp=TimestampType(),
    position_timestamp=TimestampType(),
    last_contact_timestamp=TimestampType(),
)
POSITION_SCHEMA = project_schema(
    OBSERVATION_SCHEMA,
    "icao24",
    "event_timestamp",
    "latitude",
    "longitude",
    "baro_altitude",
    "geo_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "on_ground",
)
AIRCRAFT_SCHEMA = project_schema(
    OBSERVATION_SCHEMA, "icao24", "callsign", "origin_country"
)
SIGHTING_SCHEMA = project_schema(
    OBSERVATION_SCHEMA, "event_time", "last_contact", *AIRCRAFT_SCHEMA.names
)
ENRICHED_POSITION_SCHEMA = project_schema(
    OBSERVATION_SCHEMA, *POSITION_SCHEMA.names, "callsign", "origin_country"
)
DAILY_METRIC_SCHEMA = build_schema(
    event_date=DateType(),
    origin_country=StringType(),
    total_observations=LongType(),
    active_aircraft=LongType(),
    avg_baro_altitude=DoubleType(),
    avg_geo_altitude=DoubleType(),
    avg_velocity=DoubleType(),
)
CHECK_RESULT_SCHEMA = build_schema(check=StringType(), failed_records=LongType())
STAGE_RUN_SCHEMA = build_schema(
    run_number=IntegerType(),
    stage=StringType(),
    rows_read=LongType(),
    rows_written=LongType(),
)
REJECTED_EVENT_SCHEMA = build_schema(*LANDED_EVENT_SCHEMA, reasons=StringType())
AIRCRAFT_VERSION_SCHEMA = build_schema(
    icao24=StringType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    callsign=StringType(),
    origin_country=StringType(),
    observations=LongType(),
)
AIRCRAFT_SKETCH_SCHEMA = build_schema(
    event_date=DateType(), origin_country=StringType(), sketch=BinaryType()
)
