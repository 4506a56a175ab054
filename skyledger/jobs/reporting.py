"""Dashboard queries, quality checks and analyses over the warehouse tables, optionally limited to a date range."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions.epoch import utc_date, timestamp_to_utc_date
from skyledger.jobs.warehouse import Warehouse
from skyledger.models import corridors, phases, shapes, unusual_flights
from skyledger.operators import (
    dashboard,
    feed_audit,
    flights,
    history,
    marts,
    places,
    quality,
    safety,
    simplify,
    sketches,
    tracks,
    traffic,
)
from skyledger.sources.tables import Table

Analysis = Callable[[DataFrame], DataFrame]

# A lookback or lookahead of this many days is effectively unbounded.
ALL_DAYS = date.max.toordinal()


@dataclass(frozen=True)
class Period:
    """A view of the warehouse over an inclusive UTC date range. Partitions outside the range are pruned.

    Rows with a null date are included only if the period has no bounds or ``with_unknown_day`` is set.
    """

    warehouse: Warehouse
    first_day: date | None = None
    last_day: date | None = None
    with_unknown_day: bool = False

    @property
    def observations(self) -> DataFrame:
        return self._rows(self.warehouse.observations)

    @property
    def positions(self) -> DataFrame:
        return self._rows(self.warehouse.positions)

    @property
    def metrics(self) -> DataFrame:
        return self._rows(self.warehouse.metrics)

    @property
    def aircraft(self) -> DataFrame:
        """The full aircraft dimension, which is not partitioned by date."""
        return self.warehouse.aircraft.read()

    @property
    def checked_tables(self) -> tuple[DataFrame, ...]:
        """The four refined tables, excluding expired days. Null dates are always invalid, so they are included."""
        first_day = max(
            filter(None, (self.first_day, self.warehouse.first_kept_day)), default=None
        )
        period = replace(self, first_day=first_day, with_unknown_day=True)
        return period.observations, period.positions, period.aircraft, period.metrics

    def analyse(
        self, analysis: Analysis, date_col: Column, days_before: int, days_after: int
    ) -> DataFrame:
        """Run an analysis on the observations and return the rows whose ``date_col`` falls in the period.

        Only the period plus the lookback and lookahead is read, so these must cover every input those rows depend on.
        """

        def shift_date(bound: date | None, days: int) -> date | None:
            return bound and date.fromordinal(
                min(max(bound.toordinal() + days, 1), ALL_DAYS)
            )

        padded = Period(
            self.warehouse,
            shift_date(self.first_day, -days_before),
            shift_date(self.last_day, days_after),
        )
        df = analysis(padded.observations)
        df = df.filter(date_col >= self.first_day) if self.first_day else df
        return df.filter(date_col <= self.last_day) if self.last_day else df

    def departing(self, analysis: Analysis = flights.trips) -> DataFrame:
        """Return the complete trips, or their shapes, that depart within the period."""
        return self.analyse(analysis, utc_date("departure.event_time"), 0, ALL_DAYS)

    def _rows(self, table: Table) -> DataFrame:
        if not (self.first_day or self.last_day):
            return table.read()
        start = self.first_day or date.min
        end = self.last_day or date.max
        partitions = {
            day
            for day in table.partitions()
            if (start <= day <= end if day else self.with_unknown_day)
        }
        return table.read_partitions(partitions)


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return a single row with each stage's row count across all dates."""
    return dashboard.row_counts(
        total_events=warehouse.raw.read(),
        silver_events=warehouse.observations.read(),
        total_positions=warehouse.positions.read(),
        total_aircraft=warehouse.aircraft.read(),
    )


Report = Callable[[Period], DataFrame]


@dataclass(frozen=True)
class TimeSeriesReport:
    """A report with a date or timestamp ``column`` and the lookback and lookahead, in days, that its rows need."""

    analysis: Analysis
    column: str
    days_before: int = 0
    days_after: int = 0

    def __call__(self, period: Period) -> DataFrame:
        return period.analyse(
            self.analysis, self.day(), self.days_before, self.days_after
        )

    def day(self) -> Column:
        return (
            col(self.column)
            if self.column == "event_date"
            else timestamp_to_utc_date(self.column)
        )


DASHBOARD: dict[str, Report] = {
    "table_counts": lambda period: table_counts(period.warehouse),
    "run_log": lambda period: period.warehouse.run_log.read(),
    "kpis": lambda period: dashboard.compute_kpis(period.observations),
    "observations_over_time": lambda period: dashboard.observations_over_time(
        period.observations
    ),
    "top_countries_by_aircraft": lambda period: dashboard.top_countries_by_aircraft(
        period.observations
    ),
    "top_countries_by_observations": lambda period: dashboard.top_countries_by_observations(
        period.metrics
    ),
    "latest_positions": lambda period: dashboard.latest_positions(period.observations),
    "recent_observations": lambda period: dashboard.recent_observations(
        period.observations
    ),
    "recent_positions": lambda period: dashboard.recent_positions(period.positions),
    "leading_metrics": lambda period: dashboard.top_metrics(period.metrics),
    "positions_with_aircraft": lambda period: marts.join_aircraft_dimension(
        period.positions, period.aircraft
    ),
}

# A row's key determines its date partition, so the latest partitions can be fully validated on their own.
CHECKS: dict[str, Report] = {
    "quality": lambda period: quality.quality_report(*period.checked_tables),
    "layer_consistency": lambda period: quality.layer_consistency(
        *period.checked_tables
    ),
}

# Running these for a period returns exactly the same rows as a full-history run filtered to its dates.
TIME_SERIES_REPORTS = {
    "rolling_active_aircraft": TimeSeriesReport(
        traffic.rolling_active_aircraft, "event_date", ALL_DAYS
    ),
    "country_daily_ranking": TimeSeriesReport(
        traffic.country_daily_ranking, "event_date", 1
    ),
    "attribute_history": TimeSeriesReport(
        history.attribute_history, "valid_from", ALL_DAYS, ALL_DAYS
    ),
    "flight_legs": TimeSeriesReport(flights.flight_legs, "start_time", 1, ALL_DAYS),
    "takeoffs_and_landings": TimeSeriesReport(
        flights.takeoffs_and_landings, "event_timestamp", 1
    ),
    "daily_usage": TimeSeriesReport(flights.daily_usage, "event_date", 1),
    "position_jumps": TimeSeriesReport(
        tracks.position_jumps, "event_timestamp", ALL_DAYS
    ),
    "coverage_gaps": TimeSeriesReport(tracks.coverage_gaps, "lost_at", 0, ALL_DAYS),
    "resampled_tracks": TimeSeriesReport(tracks.resample_tracks, "grid_time", 1, 1),
    "simplified_tracks": TimeSeriesReport(
        simplify.simplify_tracks, "event_timestamp", ALL_DAYS, ALL_DAYS
    ),
    "airspace_replay": TimeSeriesReport(tracks.airspace_replay, "replay_time", 1),
    "close_encounters": TimeSeriesReport(safety.close_encounters, "event_timestamp"),
    "emergency_episodes": TimeSeriesReport(
        safety.emergency_episodes, "start_time", 1, ALL_DAYS
    ),
    "holding_patterns": TimeSeriesReport(
        safety.holding_patterns, "start_time", 1, ALL_DAYS
    ),
}

SUMMARIES: dict[str, Report] = {
    "traffic_rollup": lambda period: traffic.traffic_rollup(period.observations),
    "traffic_density_grid": lambda period: traffic.traffic_density_grid(
        period.observations
    ),
    "motion_quantiles": lambda period: sketches.motion_quantiles(period.observations),
    "position_freshness": lambda period: feed_audit.position_freshness(
        period.observations
    ),
    "flight_phases": lambda period: phases.cluster_flight_phases(period.observations),
    "ground_sites": lambda period: places.ground_sites(period.observations),
    "route_flows": lambda period: places.route_flows(period.departing()),
    "hub_rank": lambda period: places.hub_rank(period.departing()),
    "hops_from_busiest_hub": lambda period: places.hops_from_busiest_hub(
        period.departing()
    ),
    "unusual_flights": lambda period: unusual_flights.score_flights(
        period.departing(shapes.flight_shapes)
    ),
    "route_corridors": lambda period: corridors.route_corridors(
        period.departing(shapes.flight_shapes)
    ),
}

REPORTS = DASHBOARD | CHECKS | TIME_SERIES_REPORTS | SUMMARIES
