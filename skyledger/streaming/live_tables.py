"""Tables updated incrementally from a stream, with exact results despite late or duplicate events.

Each takes an event stream with a ``landed_at`` column and is stored in its own directory together
with its checkpoint. Unbounded state is kept in day-partitioned tables rather than in a state
store, and a batch reprocesses only the days it affects.
"""

from abc import ABC, abstractmethod
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from skyledger.functions.epoch import (
    MINUTE,
    epoch_to_timestamp,
    period_number,
    utc_date,
    utc_hour,
)
from skyledger.operators import cleaning, marts
from skyledger.operators.feed_audit import hourly_feed_quality
from skyledger.operators.keyed import union_by_name
from skyledger.operators.safety import is_emergency
from skyledger.operators.sequences import MAX_GAP_SECONDS
from skyledger.schemas import (
    DAILY_METRIC_SCHEMA,
    EVENT_SCHEMA,
    ENRICHED_POSITION_SCHEMA,
    OBSERVATION_KEY,
    project_schema,
    build_schema,
)
from skyledger.scratch import cached
from skyledger.sources.merges import insert_new, merge, upsert
from skyledger.sources.tables import (
    Table,
    by_date,
    by_timestamp_day,
    by_epoch_seconds_day,
    by_hash,
)
from skyledger.sources.time_spans import TimeSpans
from skyledger.streaming.runner import run_batches
from skyledger.streaming.stages import upsert_latest_reports

POSITION_BUCKETS = 8


class LiveTable(ABC):
    """A table under ``root`` that is updated from a stream and resumes from its checkpoint."""

    REREADS_BATCH = False

    def __init__(self, root: str, table: Table):
        self.checkpoint = f"{root}/checkpoint"
        self.table = table

    def follow(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available events and stop, or keep running with a trigger every ``interval``."""

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            with cached(batch) if self.REREADS_BATCH else nullcontext():
                self.apply(batch, batch_number)

        return run_batches(
            self.prepare(events), process_batch, self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the table as of the last batch."""
        return self.table.read()

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Filter and project the input to the rows and columns that ``apply`` needs."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_number: int) -> None:
        """Update the table with a prepared batch. Must be idempotent."""


class LatestPositions(LiveTable):
    """The latest position per aircraft. Reports are stored raw so they compare consistently with incoming ones.

    A batch rewrites only the ``buckets`` in which it supersedes a stored report. The bucket count is fixed at creation.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = POSITION_BUCKETS):
        super().__init__(
            root,
            Table(spark, f"{root}/latest", EVENT_SCHEMA, by_hash("icao24", buckets)),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return _valid_timed_reports(events).select(*EVENT_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        upsert_latest_reports(batch, self.table)

    def read(self) -> DataFrame:
        return cleaning.normalise_reports(self.table.read()).select(
            *ENRICHED_POSITION_SCHEMA.names
        )


class DailyMetrics(LiveTable):
    """Daily metrics per country, maintained without landing files or full rebuilds.

    The reports table is append-only, and duplicates are resolved when a day is recomputed. A higher-ranked
    report therefore supersedes an earlier one without any stored report being rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            Table(spark, f"{root}/metrics", DAILY_METRIC_SCHEMA, by_date("event_date")),
        )
        self.reports = Table(
            spark, f"{root}/reports", EVENT_SCHEMA, by_epoch_seconds_day("event_time")
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return cleaning.valid_reports(events).select(*EVENT_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        with cached(cleaning.deduplicate_reports(batch)) as reports:
            affected_days = self.reports.partitions_of(reports)
            self.reports.append(reports)
        observations = cleaning.observations(
            self.reports.read_partitions(affected_days), marts.METRIC_FIELDS
        )
        self.table.replace_partitions(marts.daily_metrics(observations))


class TrafficWindows(LiveTable):
    """Exact counts of observations and distinct aircraft in sliding event-time windows."""

    SCHEMA = build_schema(
        window_start=TimestampType(),
        window_end=TimestampType(),
        observations=LongType(),
        active_aircraft=LongType(),
    )
    LENGTH = 15 * MINUTE
    SLIDE = 5 * MINUTE
    REREADS_BATCH = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            Table(
                spark, f"{root}/windows", self.SCHEMA, by_timestamp_day("window_start")
            ),
        )
        self.keys = _key_table(spark, root)

    def prepare(self, events: DataFrame) -> DataFrame:
        return _valid_timed_reports(events).select(*OBSERVATION_KEY)

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        """Recompute only the windows affected by the batch, from the stored keys in the time slots they cover."""
        insert_new(self.keys, batch, OBSERVATION_KEY)
        slot = period_number("event_time", self.SLIDE)
        overlap_slots = self.LENGTH // self.SLIDE - 1

        def explode_slot_range(before: int, after: int) -> Column:
            return explode(sequence(col("slot") - before, col("slot") + after))

        with cached(batch.select(slot.alias("slot")).distinct()) as batch_slots:
            window_starts = batch_slots.select(
                explode_slot_range(overlap_slots, 0).alias("start")
            )
            covered_slots = batch_slots.select(
                explode_slot_range(overlap_slots, overlap_slots).alias("slot")
            )
            slot_bounds = explode(
                array(col("slot") * self.SLIDE, (col("slot") + 1) * self.SLIDE - 1)
            )
            candidate_keys = self.keys.read_around(
                TimeSpans.of(covered_slots.select(slot_bounds.alias("event_time")))
            )
            keys = candidate_keys.withColumn("slot", slot).join(
                covered_slots, "slot", "left_semi"
            )
            slot_counts = (
                keys.groupBy("slot", "icao24")
                .count()
                .withColumn("start", explode_slot_range(overlap_slots, 0))
            )
            windows = slot_counts.join(window_starts, "start", "left_semi").groupBy(
                timestamp_seconds(col("start") * self.SLIDE).alias("window_start"),
                timestamp_seconds(col("start") * self.SLIDE + self.LENGTH).alias(
                    "window_end"
                ),
            )
            aggregations = F.sum("count").alias("observations"), count_distinct(
                "icao24"
            ).alias("active_aircraft")
            upsert(self.table, windows.agg(*aggregations), ["window_start"])


class TrackingSessions(LiveTable):
    """Sessions of continuous tracking for each aircraft.

    A session is stored as one row per day it covers, and rows that continue across midnight are merged on read.
    A late row therefore changes only its own day, even if it connects two sessions that last for weeks.
    """

    SCHEMA = build_schema(
        icao24=StringType(),
        first_time=LongType(),
        last_time=LongType(),
        observations=LongType(),
    )
    REREADS_BATCH = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            Table(
                spark,
                f"{root}/sessions",
                self.SCHEMA,
                by_epoch_seconds_day("first_time"),
            ),
        )
        self.keys = _key_table(spark, root)

    def prepare(self, events: DataFrame) -> DataFrame:
        return _valid_timed_reports(events).select(*OBSERVATION_KEY)

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        """Recompute the sessions for each (aircraft, day) pair in the batch."""
        insert_new(self.keys, batch, OBSERVATION_KEY)
        join_keys = ["icao24", "day"]
        affected_aircraft_days = batch.select(
            "icao24", utc_date("event_time").alias("day")
        ).distinct()
        keys = self.keys.read_partitions(self.keys.partitions_of(batch)).withColumn(
            "day", utc_date("event_time")
        )
        session_window = F.session_window(
            epoch_to_timestamp("event_time"), f"{MAX_GAP_SECONDS} seconds"
        )
        session_groups = keys.join(
            affected_aircraft_days, join_keys, "left_semi"
        ).groupBy(*join_keys, session_window)
        sessions = session_groups.agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("observations"),
        )

        def replace_sessions(stored: DataFrame, new: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    stored.withColumn("day", utc_date("first_time")).join(
                        new, join_keys, "left_anti"
                    ),
                    new,
                ]
            )

        merge(self.table, sessions.drop("session_window"), replace_sessions)

    def read(self) -> DataFrame:
        aircraft_window = Window.partitionBy("icao24").orderBy("first_time")
        is_continuation = (
            col("first_time") - lag("last_time").over(aircraft_window)
            <= MAX_GAP_SECONDS
        )
        segments = self.table.read().withColumn(
            "opens_at", when(~is_continuation.eqNullSafe(True), col("first_time"))
        )
        sessionised = segments.withColumn(
            "session_start", timestamp_seconds(F.max("opens_at").over(aircraft_window))
        )
        return sessionised.groupBy("icao24", "session_start").agg(
            timestamp_seconds(F.max("last_time")).alias("session_end"),
            F.sum("observations").alias("observations"),
        )


class EmergencyAlerts(LiveTable):
    """One alert per aircraft, emergency code and UTC hour, appended in the first batch that contains it."""

    SCHEMA = build_schema(
        icao24=StringType(),
        squawk=StringType(),
        alert_hour=TimestampType(),
        known_aircraft=BooleanType(),
        callsign=StringType(),
        origin_country=StringType(),
    )

    def __init__(self, spark: SparkSession, root: str, aircraft: Table):
        super().__init__(
            root,
            Table(spark, f"{root}/alerts", self.SCHEMA, by_timestamp_day("alert_hour")),
        )
        self.aircraft = aircraft

    def prepare(self, events: DataFrame) -> DataFrame:
        emergencies = _valid_timed_reports(events).filter(is_emergency())
        return emergencies.select(
            "icao24", "squawk", utc_hour("event_time").alias("alert_hour")
        )

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        dimension = marts.repair_dimension(self.aircraft.read()).withColumn(
            "known_aircraft", lit(True)
        )
        alerts = (
            batch.distinct()
            .join(dimension, "icao24", "left")
            .fillna(False, "known_aircraft")
        )
        insert_new(self.table, alerts, batch.columns)


class FeedQuality(LiveTable):
    """Counts of null keys and invalid coordinates per arrival hour.

    Each hourly row stores the number of the last batch applied to it, so a replayed batch is not double-counted.
    """

    SCHEMA = build_schema(
        landed_hour=TimestampType(),
        total_rows=LongType(),
        null_icao24=LongType(),
        null_event_time=LongType(),
        null_position=LongType(),
        invalid_latitude=LongType(),
        invalid_longitude=LongType(),
        accepted_rows=LongType(),
        last_batch=LongType(),
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            Table(spark, f"{root}/hours", self.SCHEMA, by_timestamp_day("landed_hour")),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("landed_at", *OBSERVATION_KEY, "latitude", "longitude")

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        hourly_counts = hourly_feed_quality(batch)
        sums = [
            F.sum(name).alias(name)
            for name in hourly_counts.drop("landed_hour").columns
        ]

        def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
            combined = stored.unionByName(
                new.join(stored, ["landed_hour", "last_batch"], "left_anti")
            )
            return combined.groupBy("landed_hour").agg(
                *sums, F.max("last_batch").alias("last_batch")
            )

        merge(
            self.table,
            hourly_counts.withColumn("last_batch", lit(batch_number).cast("bigint")),
            merge_counts,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")


def _valid_timed_reports(events: DataFrame) -> DataFrame:
    return cleaning.timed(cleaning.valid_reports(events))


def _key_table(spark: SparkSession, root: str) -> Table:
    return Table(
        spark,
        f"{root}/keys",
        project_schema(EVENT_SCHEMA, *OBSERVATION_KEY),
        by_epoch_seconds_day("event_time"),
    )
