"""Per-aircraft window operations that avoid sorting an aircraft's full history in one task.

The input must have ``icao24`` and a non-null ``event_time``, and be unique on that pair. To limit
skew, it is partitioned into six-hour slices, so a window holds at most 21,600 rows even for an
address shared by thousands of transponders. Values that cross a slice boundary are resolved from the
boundary rows, so the results match those of a single window over the full history.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.epoch import HOUR, MINUTE, period_number

SLICE_SECONDS = 6 * HOUR

# A longer gap between reports starts a new track.
MAX_GAP_SECONDS = 15 * MINUTE

# An expression over two consecutive rows of an aircraft, passed as structs in time order.
StepExpression = Callable[[Column, Column], Column]


class RunAggregate(NamedTuple):
    """An aggregation over a run. ``aggregate`` must also merge its partial results, as sum, min and max do."""

    aggregate: Callable[[Column], Column]
    value: Column


def elapsed(earlier: Column, later: Column) -> Column:
    """Return the number of seconds between two rows."""
    return later["event_time"] - earlier["event_time"]


def unbroken(earlier: Column, later: Column) -> Column:
    """Return whether two consecutive rows are close enough in time to belong to the same track."""
    return elapsed(earlier, later) <= MAX_GAP_SECONDS


def with_next(df: DataFrame) -> DataFrame:
    """Return each row as a ``point`` struct with the aircraft's ``next`` point (or null), regardless of the gap.

    The last row of a slice gets its successor from a second window over the first and last rows of each slice.
    """
    lead_df = _pack_points(df).withColumns(
        {
            "next": lead("point").over(slice_window()),
            "is_first": lag("event_time").over(slice_window()).isNull(),
        }
    )
    is_last = isnull("next")
    boundary_rows = lead_df.filter(col("is_first") | is_last)
    boundary_lead_df = boundary_rows.withColumn(
        "across", lead("point").over(Window.partitionBy("icao24").orderBy("event_time"))
    )
    cross_slice_pairs = boundary_lead_df.filter(is_last).select(
        "icao24", "point", col("across").alias("next")
    )
    return (
        lead_df.filter(~is_last)
        .select("icao24", "point", "next")
        .unionByName(cross_slice_pairs)
    )


def with_previous(df: DataFrame, within: int) -> DataFrame:
    """Return each row as a ``point`` struct with the aircraft's ``previous`` point.

    ``previous`` is null unless it is at most ``within`` seconds earlier, so only one shuffle is needed.
    The result keeps ``event_time`` and ``slice``, so ``aggregate_runs`` can reuse the partitioning.
    """
    lagged_df = with_overlapping_slices(_pack_points(df), within).withColumn(
        "previous", lag("point").over(slice_window())
    )
    is_recent = elapsed(col("previous"), col("point")) <= within
    return (
        lagged_df.filter(~col("is_lent"))
        .drop("is_lent")
        .withColumn("previous", when(is_recent, col("previous")))
    )


def with_overlapping_slices(df: DataFrame, overlap_seconds: int) -> DataFrame:
    """Assign each row a ``slice``, and copy the rows in a slice's last ``overlap_seconds`` into the next slice.

    The copies are flagged with ``is_lent``.
    """
    if overlap_seconds > SLICE_SECONDS:
        raise ValueError(f"Slices cannot overlap by more than {SLICE_SECONDS} seconds")
    slice_ids = slices_between(col("event_time"), col("event_time") + overlap_seconds)
    return df.withColumn("slice", explode(slice_ids)).withColumn(
        "is_lent", col("slice") != current_slice()
    )


def slice_window() -> WindowSpec:
    """Return a window partitioned by aircraft and ``slice`` and ordered by event time."""
    return Window.partitionBy("icao24", "slice").orderBy("event_time")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to run from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def current_slice() -> Column:
    """Return the slice ID of the current row."""
    return period_number("event_time", SLICE_SECONDS)


def slices_between(start: Column, end: Column) -> Column:
    """Return the IDs of the slices covering the time range from ``start`` to ``end``, inclusive."""
    return sequence(
        period_number(start, SLICE_SECONDS), period_number(end, SLICE_SECONDS)
    )


def aggregate_runs(
    df: DataFrame,
    is_same_run: StepExpression,
    totals: Mapping[str, RunAggregate] | None = None,
    step_sums: Mapping[str, StepExpression] | None = None,
) -> DataFrame:
    """Sessionise each aircraft's rows into maximal runs whose consecutive rows satisfy ``is_same_run``.

    Returns one row per run with ``icao24``, the ``first`` and ``last`` rows as structs, the row count as
    ``points``, the ``totals`` over the run's rows and the ``step_sums`` over its pairs of consecutive rows.
    """
    point = _point_struct(df)
    row_number = col("position")
    previous = col("before")
    has_previous_in_run = col("joined")
    has_next_in_run = col("goes_on")
    # Without custom aggregates, only the first and last rows of each run need to be aggregated.
    is_needed = (
        lit(True) if totals or step_sums else ~(has_previous_in_run & has_next_in_run)
    )
    totals = {
        "first": RunAggregate(F.min, when(~has_previous_in_run, point)),
        "last": RunAggregate(F.max, when(~has_next_in_run, point)),
        "points": RunAggregate(
            F.sum,
            when(has_next_in_run, 0).otherwise(row_number + 1)
            - when(has_previous_in_run, 0).otherwise(row_number),
        ),
        **(totals or {}),
    }
    step_sums = step_sums or {}

    def step_value_or_zero(step: StepExpression, row: Column) -> Column:
        return when(has_previous_in_run, step(previous, row)).otherwise(0)

    window = slice_window()
    partial_runs = (
        _with_slice(df)
        .withColumns(
            {"before": lag(point).over(window), "position": F.row_number().over(window)}
        )
        .withColumn(
            "joined",
            (previous.isNotNull() & is_same_run(previous, point)).eqNullSafe(True),
        )
        .withColumns(
            {
                "piece": _run_start_time("event_time", window),
                "goes_on": lead(has_previous_in_run, 1, False).over(window),
            }
        )
        .filter(is_needed)
        .groupBy("icao24", "slice", "piece")
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            ),
            *(
                F.sum(step_value_or_zero(step, point)).alias(name)
                for name, step in step_sums.items()
            ),
        )
    )

    # Only the first and last partial runs of a slice can belong to a longer run. Those are merged in one
    # window partition per aircraft (null ``lane``); the others stay partitioned by slice.
    partial_run_window = Window.partitionBy("icao24", "slice").orderBy("piece")
    is_interior = (
        lag("piece").over(partial_run_window).isNotNull()
        & lead("piece").over(partial_run_window).isNotNull()
    )
    merge_window = Window.partitionBy("icao24", "lane").orderBy("piece")
    first = col("first")
    crosses_slice = period_number(previous["event_time"], SLICE_SECONDS) < col("slice")
    return (
        partial_runs.withColumn("lane", when(is_interior, col("slice")))
        .withColumn("before", lag("last").over(merge_window))
        .withColumn(
            "joined", (crosses_slice & is_same_run(previous, first)).eqNullSafe(True)
        )
        .withColumn("run", _run_start_time("piece", merge_window))
        .groupBy("icao24", "lane", "run")
        .agg(
            *(total.aggregate(col(name)).alias(name) for name, total in totals.items()),
            *(
                F.sum(col(name) + step_value_or_zero(step, first)).alias(name)
                for name, step in step_sums.items()
            ),
        )
        .drop("lane", "run")
    )


def with_span(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``span`` struct with the aircraft's span that contains each row, or null if there is none.

    Spans have ``icao24`` and inclusive ``start`` and ``end`` epoch seconds, and must not overlap.
    This range join is implemented as a union and sort: each span adds a marker row to every slice it
    covers, which is then forward-filled.
    """
    markers = spans.select(
        "icao24",
        col("start").alias("event_time"),
        struct(*spans.drop("icao24").columns).alias("marker"),
        explode(slices_between(col("start"), col("end"))).alias("slice"),
    )
    is_data_row = isnull("marker")
    window = cumulative_window(
        Window.partitionBy("icao24", "slice").orderBy("event_time", is_data_row)
    )
    combined_df = _with_slice(df).unionByName(markers, allowMissingColumns=True)
    filled_df = combined_df.withColumn(
        "span", last("marker", ignorenulls=True).over(window)
    )
    is_within_span = col("event_time") <= col("span.end")
    return (
        filled_df.filter(is_data_row)
        .drop("marker")
        .withColumn("span", when(is_within_span, col("span")))
    )


def _with_slice(df: DataFrame) -> DataFrame:
    return df if "slice" in df.columns else df.withColumn("slice", current_slice())


def _point_struct(df: DataFrame) -> Column:
    """Pack a row into a struct that sorts by event time."""
    return struct(
        "event_time",
        *(name for name in df.columns if name not in ("icao24", "slice", "event_time")),
    )


def _pack_points(df: DataFrame) -> DataFrame:
    return _with_slice(df).select(
        "icao24", "slice", "event_time", _point_struct(df).alias("point")
    )


def _run_start_time(time_col: str, window: WindowSpec) -> Column:
    """Return the current run's start time, taken from the most recent row where ``joined`` is false."""
    return F.max(when(~col("joined"), col(time_col))).over(cumulative_window(window))
