"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import default_settings
from skyledger.sources import folders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a result is written. By default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    folder = f"{get_checkpoint_dir(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"
    filesystem, path = folders.resolve_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint. Best for small results that are read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Best for results that are read several times: scans benefit from column pruning, and Spark has
    accurate size statistics when deciding whether to broadcast the table.
    """
    return _write_scratch_table(rows, scratch_folder(rows.sparkSession))


class Workspace:
    """Context manager that tracks scratch tables and deletes any unreleased ones on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a scratch table."""
        folder = scratch_folder(rows.sparkSession)
        table = _write_scratch_table(rows, folder)
        self._folders[table] = folder
        return table

    def advance(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialise the next iteration's state, then release the previous one."""
        table = self.store(rows)
        self.release(previous_df)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            filesystem, path = folders.resolve_path(
                table.sparkSession, self._folders.pop(table)
            )
            filesystem.cancelDeleteOnExit(path)
            filesystem.delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch table that is deleted on success and kept for recovery on failure."""
    folder = scratch_folder(rows.sparkSession)
    staged_df = _write_scratch_table(rows, folder)
    filesystem, path = folders.resolve_path(rows.sparkSession, folder)
    filesystem.cancelDeleteOnExit(path)
    try:
        yield staged_df
    except Exception as exc:
        exc.add_note(f"The staged rows are kept in {folder}")
        raise
    filesystem.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_scratch_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Dictionary encoding is not worth it for short-lived tables."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            f"{folder}/rows", compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
