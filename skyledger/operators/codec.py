"""Encoding and decoding of the ingestion formats: state vectors, topic messages and landed JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType

from skyledger.functions.text import (
    has_content,
    parse_json_object,
    evaluate_once,
    strip_whitespace,
    decode_utf8,
)
from skyledger.schemas import EVENT_SCHEMA, project_schema, build_schema

# Index of each event field in the provider's state vector. Index 12 lists receivers and is dropped.
STATE_VECTOR_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "time_position": 3,
    "last_contact": 4,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "vertical_rate": 11,
    "geo_altitude": 13,
    "squawk": 14,
}
MIN_STATE_VECTOR_LENGTH = max(STATE_VECTOR_INDEXES.values()) + 1
MIN_HTTP_ERROR_STATUS = 400

# Vectors are first read as raw JSON strings so that a malformed one cannot invalidate the rest.
SNAPSHOT_SCHEMA = build_schema(time=StringType(), states=ArrayType(StringType()))

# The first pattern matches a JSON string that may start like an array. The second matches
# any JSON string and captures the part before its first opening bracket.
ARRAY_LIKE_STRING_PATTERN = r'" *[\[\\]'
STRING_UP_TO_BRACKET_PATTERN = r'("(?:[^"\\\[]++|\\(?!u005[bB]).)*+)(?:[^"\\]++|\\.)*+"'

# Matches Java type suffixes and hexadecimal literals, which Spark's cast would otherwise accept.
JAVA_NUMBER_PATTERN = r"[0-9.][dDfFxX]"


def poll_succeeded() -> Column:
    """Check that the provider returned a non-error HTTP status. Timeouts have no status and yield null."""
    return col("http_status") < MIN_HTTP_ERROR_STATUS


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Filters are not pushed through a generator, so an expensive parse is not re-evaluated for each filter.
    """
    return explode(array(value))


def parse_snapshot(body: Column) -> Column:
    """Parse a poll's response body with ``SNAPSHOT_SCHEMA``, or return null if it is not a JSON object.

    Once read as text, a stringified array is indistinguishable from a real one. The rare body that might contain
    one is re-parsed with its strings truncated, and any vector that is then not an array is set to null.
    """

    def nullify_non_arrays(snapshot: Column) -> Column:
        truncated_states = parse_json_object(
            regexp_replace(body, STRING_UP_TO_BRACKET_PATTERN, '$1"'), SNAPSHOT_SCHEMA
        )["states"]
        arrays = zip_with(
            snapshot["states"],
            truncated_states,
            lambda raw, truncated: when(truncated.startswith("["), raw),
        )
        return when(
            body.rlike(ARRAY_LIKE_STRING_PATTERN), snapshot.withField("states", arrays)
        ).otherwise(snapshot)

    return evaluate_once(parse_json_object(body, SNAPSHOT_SCHEMA), nullify_non_arrays)


def extract_snapshot_events(polls: DataFrame) -> DataFrame:
    """Extract one event, with its ``polled_at``, per complete state vector in each successful poll.

    Short or null vectors are skipped, and elements that cannot be cast to their field's type become null.
    Empty callsigns become null; all others are trimmed.
    """
    snapshots = polls.filter(poll_succeeded()).select(
        "polled_at",
        with_pushdown_barrier(parse_snapshot(col("body"))).alias("snapshot"),
    )
    vectors = snapshots.select(
        "polled_at",
        col("snapshot.time").try_cast("bigint").alias("event_time"),
        explode("snapshot.states").alias("vector"),
    ).select(
        "polled_at",
        "event_time",
        with_pushdown_barrier(from_json("vector", "array<string>")).alias("slots"),
    )
    fields = [
        _try_cast_strict(get("slots", index), EVENT_SCHEMA[name].dataType).alias(name)
        for name, index in STATE_VECTOR_INDEXES.items()
    ]
    events = vectors.filter(size("slots") >= MIN_STATE_VECTOR_LENGTH).select(
        "event_time", *fields, "polled_at"
    )
    return events.withColumn(
        "callsign", when(col("callsign") != "", strip_whitespace("callsign"))
    )


def encode_messages(events: DataFrame, published_at: Column) -> DataFrame:
    """Serialise each event as a UTF-8 JSON message, including null fields."""
    event_json = to_json(struct(*EVENT_SCHEMA.names), {"ignoreNullFields": "false"})
    return events.select(
        published_at.alias("published_at"), event_json.cast("binary").alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into an event. A payload that is not a UTF-8 JSON object yields a row of nulls."""
    return _decode(messages, decode_utf8("payload"))


def decode_landed_events(messages: DataFrame) -> DataFrame:
    """Decode messages like ``decode_messages``, keeping the publish time as ``landed_at``."""
    return _decode(
        messages.withColumnRenamed("published_at", "landed_at"),
        decode_utf8("payload"),
        "landed_at",
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each non-blank line into an event. A line that is not a JSON object yields a row of nulls."""
    return _decode(lines.filter(has_content("line")), col("line"))


def message_lines(messages: DataFrame) -> DataFrame:
    """Convert each message to a JSON ``line``, keeping its ``published_at``.

    JSON objects keep all fields, including unknown ones. Their line breaks can only be insignificant whitespace
    and are replaced with spaces. Any other payload is hex-encoded and wrapped in an object with no event fields.
    """
    text = decode_utf8("payload")
    is_json_object = parse_json_object(
        text, project_schema(EVENT_SCHEMA, "icao24")
    ).isNotNull()
    single_line = replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    fallback = to_json(struct(F.hex("payload").alias("unreadable_payload")))
    return messages.select(
        "published_at",
        when(is_json_object, single_line).otherwise(fallback).alias("line"),
    )


def _try_cast_strict(text: Column, data_type: DataType) -> Column:
    return (
        when(~text.rlike(JAVA_NUMBER_PATTERN), text)
        if data_type == DoubleType()
        else text
    ).try_cast(data_type)


def _decode(df: DataFrame, text: Column, *extra_cols: str) -> DataFrame:
    return df.select(
        with_pushdown_barrier(parse_json_object(text, EVENT_SCHEMA)).alias("event"),
        *extra_cols
    ).select("event.*", *extra_cols)
