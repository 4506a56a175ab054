"""Replay stored events in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)


def split_into_arrival_batches(
    landed_events: DataFrame, max_batches: int
) -> list[DataFrame]:
    """Split events into at most ``max_batches`` consecutive ``landed_at`` ranges with roughly equal row counts."""
    landed_micros = unix_micros("landed_at")
    quantiles = [i / max_batches for i in range(max_batches)]
    lower_bounds, max_micros = landed_events.agg(
        percentile_approx(landed_micros, quantiles), F.max(landed_micros)
    ).first()
    if max_micros is None:
        return []
    boundaries = [
        timestamp_micros(lit(bound))
        for bound in sorted({*lower_bounds, max_micros + 1})
    ]
    landed_at = col("landed_at")
    return [
        landed_events.filter((landed_at >= start) & (landed_at < end))
        for start, end in pairwise(boundaries)
    ]
