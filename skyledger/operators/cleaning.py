"""Clean raw events into observations: one valid, normalised report per aircraft and event time."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, isnull, lit, trim, upper, when

from skyledger.functions.epoch import (
    DAY,
    epoch_to_timestamp,
    valid_epoch_or_null,
    is_valid_epoch,
    period_number,
)
from skyledger.functions.geo import in_range
from skyledger.operators.keyed import keep_first_per_key, deduplicate_new_rows
from skyledger.schemas import EVENT_SCHEMA, OBSERVATION_KEY

# Reports with the same key are ranked by these raw fields, descending with nulls last. The first is kept.
TIEBREAK_FIELDS = (
    "last_contact",
    *(
        name
        for name in EVENT_SCHEMA.names
        if name not in (*OBSERVATION_KEY, "last_contact")
    ),
)

TIMESTAMP_SOURCES = {
    "event_timestamp": "event_time",
    "position_timestamp": "time_position",
    "last_contact_timestamp": "last_contact",
}


def is_valid() -> Column:
    """Check that an event has a non-null ``icao24`` and in-range coordinates."""
    return col("icao24").isNotNull() & in_range("latitude") & in_range("longitude")


def rejection_reasons() -> dict[str, Column]:
    """Map each reason for failing ``is_valid`` to its condition."""
    return {
        "null_icao24": col("icao24").isNull(),
        "null_latitude": col("latitude").isNull(),
        "invalid_latitude": ~in_range("latitude"),
        "null_longitude": col("longitude").isNull(),
        "invalid_longitude": ~in_range("longitude"),
    }


def valid_reports(events: DataFrame) -> DataFrame:
    """Return the events that pass validation, without normalising or deduplicating them."""
    return events.filter(is_valid())


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the raw events that ``valid_reports`` drops, with comma-separated ``reasons``."""
    reasons = [
        when(condition, reason) for reason, condition in rejection_reasons().items()
    ]
    return events.filter(~is_valid().eqNullSafe(True)).withColumn(
        "reasons", concat_ws(",", *reasons)
    )


def timed(df: DataFrame) -> DataFrame:
    """Return the rows with a valid event time."""
    return df.filter(is_valid_epoch("event_time"))


def select_track_points(observations: DataFrame, *fields: str) -> DataFrame:
    """Select the key columns and ``fields`` from observations with a valid event time."""
    return timed(observations).select("icao24", "event_time", *fields)


def collect_event_days(df: DataFrame) -> set[int | None]:
    """Collect the distinct UTC event days as days since the epoch. ``None`` represents null or invalid times."""
    return {
        row[0]
        for row in df.select(period_number(valid_epoch_or_null("event_time"), DAY))
        .distinct()
        .collect()
    }


def filter_by_days(df: DataFrame, days: Collection[int | None]) -> DataFrame:
    """Filter to ``days``, as returned by ``collect_event_days``. The bounding time range is pushed down to the scan."""
    known_days = [day for day in days if day is not None]
    predicate = (
        isnull("event_time") | ~is_valid_epoch("event_time")
        if None in days
        else lit(False)
    )
    if known_days:
        in_time_range = col("event_time").between(
            min(known_days) * DAY, (max(known_days) + 1) * DAY - 1
        )
        predicate |= in_time_range & period_number("event_time", DAY).isin(known_days)
    return df.filter(predicate)


def normalise_reports(reports: DataFrame) -> DataFrame:
    """Trim and upper-case the callsign, trim the country and add timestamps, skipping missing source columns."""
    columns = set(reports.columns)
    string_exprs = {
        "callsign": upper(trim("callsign")),
        "origin_country": trim("origin_country"),
    }
    updates = {name: expr for name, expr in string_exprs.items() if name in columns}
    updates |= {
        name: epoch_to_timestamp(source)
        for name, source in TIMESTAMP_SOURCES.items()
        if source in columns
    }
    return reports.withColumns(updates)


def deduplicate_reports(
    reports: DataFrame, key: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Keep the top-ranked report per key, unchanged. Null event times are treated as equal."""
    order = _tiebreak_order(reports)
    return (
        keep_first_per_key(reports, key, order)
        if order
        else reports.dropDuplicates(list(key))
    )


def get_latest_reports(
    reports: DataFrame, key: Sequence[str] = ("icao24",)
) -> DataFrame:
    """Return the latest report per key. Valid event times rank above null or invalid ones.

    Ties are broken in the same pass, so the input does not have to be deduplicated.
    """
    latest_first = [valid_epoch_or_null("event_time").desc(), desc("event_time")]
    return keep_first_per_key(reports, key, [*latest_first, *_tiebreak_order(reports)])


def select_dedup_fields(reports: DataFrame, fields: Collection[str]) -> DataFrame:
    """Select the key columns, ``fields`` and all higher-priority tiebreak fields.

    Other fields cannot affect the deduplicated values of ``fields``, so they need not be read or shuffled.
    """
    prefix_length = max((TIEBREAK_FIELDS.index(name) + 1 for name in fields), default=0)
    return reports.select(
        *(
            name
            for name in EVENT_SCHEMA.names
            if name not in TIEBREAK_FIELDS[prefix_length:]
        )
    )


def observations(
    events: DataFrame, fields: Collection[str] = TIEBREAK_FIELDS
) -> DataFrame:
    """Validate, then deduplicate, then normalise, so that an invalid report never displaces a valid one.

    Pass only the required non-key ``fields`` to reduce the data read and shuffled.
    """
    return normalise_reports(
        deduplicate_reports(select_dedup_fields(valid_reports(events), fields))
    )


def get_new_observations(
    events: DataFrame, existing: DataFrame, fields: Collection[str] = TIEBREAK_FIELDS
) -> DataFrame:
    """Return the ``observations`` whose key is not already in ``existing``."""
    reports = select_dedup_fields(valid_reports(events), fields)
    return normalise_reports(
        deduplicate_new_rows(
            reports, existing, OBSERVATION_KEY, _tiebreak_order(reports)
        )
    )


def _tiebreak_order(reports: DataFrame) -> list[Column]:
    columns = set(reports.columns)
    return [desc(name) for name in TIEBREAK_FIELDS if name in columns]
