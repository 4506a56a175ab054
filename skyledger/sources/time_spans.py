"""The event-time ranges covered by a batch, as a predicate that can be pushed down to a table scan."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from skyledger.functions.epoch import utc_date


@dataclass(frozen=True)
class TimeSpans:
    """The minimum and maximum ``event_time`` per UTC day. Times with no valid date are grouped under ``None``."""

    days: dict[date | None, tuple[int | None, int | None]]
    has_nulls: bool
    row_count: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Compute the time spans of ``df`` in a single pass, collecting only a few aggregates per day."""
        count_exprs = count("event_time").alias("timed"), count("*").alias("n")
        stats = (
            df.groupBy(utc_date("event_time"))
            .agg(F.min("event_time"), F.max("event_time"), *count_exprs)
            .collect()
        )
        spans = {day: (min_time, max_time) for day, min_time, max_time, _, _ in stats}
        return cls(
            spans, any(row.timed < row.n for row in stats), sum(row.n for row in stats)
        )

    def condition(self) -> Column:
        """Return a predicate matching an ``event_time`` within any span, or a null one if the batch had nulls."""
        predicates = [
            col("event_time").between(*span)
            for span in self.days.values()
            if span[0] is not None
        ]
        return _balanced_or(
            [isnull("event_time") if self.has_nulls else lit(False), *predicates]
        )


def _balanced_or(predicates: list[Column]) -> Column:
    """OR the predicates as a balanced tree, since a chain over years of daily spans would be too deep to analyse."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
