"""SparkSession setup with the recommended configuration for these jobs.

These settings do not affect results, so the library also works with an externally created session.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Spark's default, INT96, is slow to write and has no statistics for data skipping.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each streaming query runs in its own session. These two settings let sessions share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **WRITE_SETTINGS,
}

_open_blocks: Counter[tuple[SparkSession, str]] = Counter()
_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when the last one using it exits.
    """
    with _lock:
        managed_keys = [
            key
            for key in settings
            if _open_blocks[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _open_blocks[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _open_blocks[spark, key] -= 1
                if not _open_blocks[spark, key]:
                    del _open_blocks[spark, key]
                    spark.conf.unset(key)
