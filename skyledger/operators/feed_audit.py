"""Data quality audits of the raw feed: polls, topic offsets and delivered events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    lag,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from skyledger.functions.epoch import (
    DAY,
    HOUR,
    MINUTE,
    valid_epoch_or_null,
    period_number,
    period_start,
    utc_date,
    timestamp_to_utc_date,
    utc_hour,
)
from skyledger.functions.numbers import is_finite
from skyledger.operators.cleaning import (
    is_valid,
    normalise_reports,
    rejection_reasons,
    timed,
)
from skyledger.operators.codec import (
    MIN_STATE_VECTOR_LENGTH,
    with_pushdown_barrier,
    parse_snapshot,
    poll_succeeded,
)
from skyledger.schemas import EVENT_SCHEMA, OBSERVATION_KEY

POLL_INTERVAL_SECONDS = 60
DELAY_PERCENTILES = (50, 99)

# Each bitmap word holds 2**6 offsets, and words are merged into blocks of 2**22 offsets.
WORD_BITS = 6
BLOCK_BITS = 22


def poll_health(polls: DataFrame) -> DataFrame:
    """Count failed, unreadable, empty and good polls per UTC day, along with the state vectors they returned."""
    parsed = polls.select(
        timestamp_to_utc_date("polled_at").alias("poll_date"),
        poll_succeeded().eqNullSafe(True).alias("answered"),
        with_pushdown_barrier(
            when(poll_succeeded(), parse_snapshot(col("body")))
        ).alias("snapshot"),
    )
    states = coalesce("snapshot.states", array())
    with_vector_counts = parsed.withColumns(
        {
            "vectors": size(states),
            "usable": size(
                F.filter(
                    states,
                    lambda vector: json_array_length(vector) >= MIN_STATE_VECTOR_LENGTH,
                )
            ),
        }
    )
    has_vectors = col("vectors") > 0
    return with_vector_counts.groupBy("poll_date").agg(
        count("*").alias("polls"),
        count_if(~col("answered")).alias("failed_polls"),
        count_if(col("answered") & isnull("snapshot")).alias("unreadable_polls"),
        count_if(isnotnull("snapshot") & ~has_vectors).alias("empty_polls"),
        count_if(has_vectors).alias("good_polls"),
        count_if(has_vectors & isnull("snapshot.time")).alias("timeless_polls"),
        F.sum("vectors").alias("state_vectors"),
        F.sum(col("vectors") - col("usable")).alias("unusable_vectors"),
    )


def topic_offset_audit(deliveries: DataFrame) -> DataFrame:
    """Count redelivered messages and gaps between the first and last offset of each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Bitmaps are merged into blocks and blocks
    into partitions, so no task sorts the offsets of a whole partition.
    """
    offset = col("message_offset")
    offset_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, 1 << WORD_BITS).cast("int")
    )
    bitmaps = deliveries.groupBy("partition_id", shiftright(offset, WORD_BITS)).agg(
        count("*").alias("deliveries"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        bit_or(offset_mask).alias("present"),
    )
    gaps = regexp_extract_all(F.bin("present"), lit("(0+)1"))
    spans = bitmaps.withColumns(
        {
            "block": shiftright("first_offset", BLOCK_BITS),
            "messages": bit_count("present"),
            "gaps": size(gaps),
            "longest_gap": length(array_max(gaps)),
        }
    )
    return _merge_spans(
        _merge_spans(spans, ["partition_id", "block"]), ["partition_id"]
    ).select(
        "partition_id",
        "deliveries",
        "messages",
        (col("deliveries") - col("messages")).alias("redeliveries"),
        "first_offset",
        "last_offset",
        "gaps",
        (col("last_offset") - col("first_offset") - col("messages") + 1).alias(
            "missing_messages"
        ),
        "longest_gap",
    )


def _merge_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge each key's disjoint spans of offsets into one, counting the gaps between them."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*key).orderBy("first_offset")
    )
    with_gaps = spans.withColumn(
        "gap_before", coalesce(col("first_offset") - previous_end - 1, lit(0))
    )
    return with_gaps.groupBy(*key).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("gaps") + count_if(col("gap_before") > 0)).alias("gaps"),
        F.max(greatest("longest_gap", "gap_before")).alias("longest_gap"),
    )


def duplicate_keys(landed_events: DataFrame) -> DataFrame:
    """Find keys delivered more than once, whether or not their events are valid.

    One variant means exact duplicates; more mean conflicting records. Only a 64-bit hash of the other
    fields is shuffled, which is enough because it only has to distinguish reports with the same key.
    """
    content_hash = xxhash64(*EVENT_SCHEMA.names, *map(isnull, EVENT_SCHEMA.names))
    variants = landed_events.groupBy("icao24", "event_time", content_hash).agg(
        count("*").alias("copies"),
        F.min("landed_at").alias("earliest"),
        F.max("landed_at").alias("latest"),
    )
    key_stats = variants.groupBy("icao24", "event_time").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("earliest").alias("first_landed_at"),
        F.max("latest").alias("last_landed_at"),
    )
    return key_stats.filter(col("copies") > 1)


def field_completeness(landed_events: DataFrame) -> DataFrame:
    """Count null and unusable (blank or non-finite) values per UTC landing day and event field."""
    field_counts = [
        struct(
            lit(field.name).alias("field_name"),
            count_if(isnull(field.name)).alias("null_rows"),
            count_if(_is_blank_or_non_finite(field)).alias("unusable_rows"),
        )
        for field in EVENT_SCHEMA
    ]
    daily_counts = landed_events.groupBy(
        timestamp_to_utc_date("landed_at").alias("landed_date")
    ).agg(count("*").alias("total_rows"), array(*field_counts).alias("tallies"))
    filled_share = (col("total_rows") - col("null_rows") - col("unusable_rows")) / col(
        "total_rows"
    )
    return daily_counts.select("landed_date", "total_rows", inline("tallies")).select(
        "landed_date",
        "field_name",
        "total_rows",
        "null_rows",
        "unusable_rows",
        filled_share.alias("filled_share"),
    )


def _is_blank_or_non_finite(field: StructField) -> Column:
    if field.dataType == StringType():
        return trim(field.name) == ""
    return ~is_finite(field.name) if field.dataType == DoubleType() else lit(False)


def hourly_feed_quality(landed_events: DataFrame) -> DataFrame:
    """Count accepted rows, missing keys and missing or invalid coordinates per UTC hour of arrival."""
    reasons = rejection_reasons()
    conditions = {
        "null_icao24": reasons["null_icao24"],
        "null_event_time": isnull("event_time"),
        "null_position": reasons["null_latitude"] | reasons["null_longitude"],
        "invalid_latitude": reasons["invalid_latitude"],
        "invalid_longitude": reasons["invalid_longitude"],
        "accepted_rows": is_valid(),
    }
    return landed_events.groupBy(
        utc_hour(unix_seconds("landed_at")).alias("landed_hour")
    ).agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def arrival_delay_profile(landed_reports: DataFrame) -> DataFrame:
    """Summarise the delay in seconds from event time to first arrival, per UTC event day.

    The percentiles are exact. They are computed from a histogram with one-second buckets, whose size
    depends on the range of delays rather than on data volume.
    """
    arrivals = (
        timed(landed_reports)
        .groupBy(*OBSERVATION_KEY)
        .agg(unix_seconds(F.min("landed_at")).alias("landed"))
    )
    histogram = arrivals.groupBy(
        utc_date("event_time").alias("event_date"),
        (col("landed") - col("event_time")).alias("delay"),
    ).agg(
        count("*").alias("arrivals"),
        count_if(period_number("landed", DAY) > period_number("event_time", DAY)).alias(
            "after_day_end"
        ),
    )
    day_window = Window.partitionBy("event_date")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("arrivals").over(day_window.orderBy("delay")),
            "in_all": F.sum("arrivals").over(day_window),
        }
    )
    delay = col("delay")
    percentiles = [
        F.min(when(col("so_far") * 100 >= col("in_all") * percent, delay)).alias(
            f"p{percent}_seconds"
        )
        for percent in DELAY_PERCENTILES
    ]
    return cumulative.groupBy("event_date").agg(
        F.sum("arrivals").alias("observations"),
        *percentiles,
        F.max(delay).alias("max_seconds"),
        F.sum(when(delay > HOUR, col("arrivals")).otherwise(0)).alias("over_one_hour"),
        F.sum("after_day_end").alias("after_day_end"),
    )


def position_freshness(
    observations: DataFrame, stale_after: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Count observations with a stale position or a stale last contact, per UTC hour."""
    position_age = col("event_time") - valid_epoch_or_null("time_position")
    contact_age = col("event_time") - valid_epoch_or_null("last_contact")
    by_hour = timed(observations).groupBy(utc_hour("event_time").alias("hour_start"))
    return by_hour.agg(
        count("*").alias("observations"),
        count_if(position_age.isNull()).alias("unknown_position_time"),
        count_if(position_age > stale_after).alias("stale_positions"),
        count_if(contact_age > stale_after).alias("stale_contacts"),
        F.max(position_age).alias("max_position_age"),
    )


def callsign_conflicts(reports: DataFrame) -> DataFrame:
    """Count the clock minutes in which multiple aircraft shared a callsign, per callsign and UTC day.

    Partitioning by minute limits skew from common callsigns. Each aircraft counts once per minute.
    """
    with_callsign = normalise_reports(timed(reports)).filter(col("callsign") != "")
    usage = with_callsign.select(
        period_start("event_time", MINUTE).alias("minute"), "callsign", "icao24"
    ).distinct()
    with_counts = usage.withColumn(
        "users", count("*").over(Window.partitionBy("minute", "callsign"))
    )
    conflicts = with_counts.filter(col("users") > 1)
    return conflicts.groupBy("callsign", utc_date("minute").alias("event_date")).agg(
        count_distinct("minute").alias("conflict_minutes"),
        count_distinct("icao24").alias("aircraft"),
        timestamp_seconds(F.min("minute")).alias("first_minute"),
        timestamp_seconds(F.max("minute")).alias("last_minute"),
    )
