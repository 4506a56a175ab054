"""Redo logging, to prevent data loss if a crash interrupts an overwrite of the only copy of the data."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import WRITE_SETTINGS, default_settings
from skyledger.sources import folders


@dataclass(frozen=True)
class RedoLog:
    """A write-ahead log that persists each change in ``folder`` before calling ``apply``, which must be idempotent."""

    spark: SparkSession
    folder: str
    apply: Callable[[DataFrame], None]

    def run(self, df: DataFrame) -> None:
        """Write ``df`` to a new log entry, apply it, then delete the entry."""
        entry_dir = f"{self.folder}/{uuid.uuid4().hex}"
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.parquet(entry_dir)
        folders.create_marker(self.spark, f"{entry_dir}/_PENDING")
        self._complete(entry_dir)
        filesystem, path = folders.resolve_path(self.spark, entry_dir)
        filesystem.delete(path, True)

    def finish(self) -> None:
        """Replay any pending log entries. Call this before reading the data they overwrite."""
        for name in folders.list_child_names(self.spark, self.folder):
            self._complete(f"{self.folder}/{name}")

    def _complete(self, change: str) -> None:
        filesystem, pending_marker = folders.resolve_path(
            self.spark, f"{change}/_PENDING"
        )
        if filesystem.exists(pending_marker):
            self.apply(self.spark.read.parquet(change))
            if not filesystem.rename(
                pending_marker,
                folders.resolve_path(self.spark, f"{change}/_APPLIED")[1],
            ):
                raise OSError(f"Could not record in {change} that it was applied")
