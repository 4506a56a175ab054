"""Readers and writers for the landing directory: immutable JSON Lines files, optionally in subdirectories.

Following Spark's convention, names starting with ``_`` or ``.`` are treated as metadata. A directory must be
written by either ``line_sink`` or other tools, not both, because the sink's metadata log hides all other files.
"""

import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.epoch import timestamp_to_utc_date
from skyledger.scratch import truncate_lineage
from skyledger.sources import folders
from skyledger.sources.streams import file_sink, file_stream_reader

LINES_PER_FILE = 1_000_000
NAMES_PER_BATCH = 10_000
FILES_PER_SUBFOLDER = 10_000
SUBFOLDERS_PER_CORE = 4
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
ENTRY_SCHEMA = "path string, file_name string, is_file boolean, size_bytes bigint, modified_second bigint"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every landed ``line``, with its file's modification time as ``landed_at``."""
    return _select_lines(spark.read.options(**LINE_OPTIONS).format("text").load(folder))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files not yet in the consuming query's checkpoint, with the schema of ``read_lines``."""
    return _select_lines(
        file_stream_reader(spark, files_per_batch)
        .options(**LINE_OPTIONS)
        .format("text")
        .load(folder)
    )


def line_sink(
    lines: DataFrame, checkpoint: str, folder: str, lines_per_file: int = LINES_PER_FILE
) -> DataStreamWriter:
    """Return a streaming writer that writes ``line`` to text files, partitioned by the UTC day of ``published_at``.

    Files are opened lazily, so an empty micro-batch creates none.
    """
    dated_df = lines.select(
        "line", timestamp_to_utc_date("published_at").alias("utc_day")
    )
    writer = (
        file_sink(dated_df, folder, checkpoint).format("text").partitionBy("utc_day")
    )
    return writer.option("maxRecordsPerFile", lines_per_file)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as one row of ``file_name``, ``landed_at`` and ``file_text``, for auditing."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("file_text"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of ``file_name``, ``size_bytes`` and ``modified_at`` (second precision) per file.

    Spark's file sources skip empty files, which an inventory must include, so executors traverse the
    tree breadth-first instead. Each task emits child paths in batches, which are then repartitioned to
    parallelise the expensive per-file metadata lookup. No file is opened.
    """
    root = folders.qualify_path(spark, folder)
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    level_dfs = []
    while not level_dfs or not pending_df.isEmpty():
        paths_df = pending_df.mapInArrow(
            partial(_list_child_paths, root), "path string"
        )
        repartitioned_df = paths_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_dfs.append(
            truncate_lineage(
                repartitioned_df.mapInArrow(partial(_stat_paths, root), ENTRY_SCHEMA)
            )
        )
        pending_df = level_dfs[-1].filter(~col("is_file")).select("path")
    files = reduce(DataFrame.unionByName, level_dfs).filter("is_file")
    return files.select(
        "file_name",
        "size_bytes",
        timestamp_seconds("modified_second").alias("modified_at"),
    )


def restore_files(files: DataFrame, folder: str, in_subfolders: bool = False) -> None:
    """Restore exported files (``file_name``, ``landed_at``, ``file_text``) to a new landing directory.

    Executors write the files, by default into one flat directory. Task retries are idempotent.
    Special characters in names are percent-encoded to prevent hidden files and path traversal;
    ``original_name`` decodes them. ``landed_at`` is restored as the modification time only on a
    mounted filesystem.

    With ``in_subfolders``, files are hashed by name into subdirectories whose number scales with the file
    count, so that ``list_files`` can list them in parallel and no single task holds every name.
    """
    spark = files.sparkSession
    root = folders.qualify_path(spark, folders.ensure_folder(spark, folder))
    output_df = files.select(
        (_hashed_subfolder(files) if in_subfolders else lit("")).alias("subfolder"),
        "file_name",
        unix_micros("landed_at").alias("micros"),
        col("file_text").cast("binary").alias("content"),
    )
    output_df.mapInArrow(partial(_write_files, root), "files bigint").agg(
        F.sum("files")
    ).first()


def original_name(encoded_name: Column) -> Column:
    """Decode the name of a file written by ``restore_files`` back to its exported name."""
    return url_decode(encoded_name)


def _select_lines(files: DataFrame) -> DataFrame:
    return files.select(
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )


def _encode_file_name(name: str) -> str:
    encoded = quote(name, safe="")
    return (
        f"%{ord(name[0]):02X}{encoded[1:]}" if name.startswith(("_", ".")) else encoded
    )


def _hashed_subfolder(files: DataFrame) -> Column:
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_subfolders = max(
        SUBFOLDERS_PER_CORE * num_cores, files.count() // FILES_PER_SUBFOLDER + 1
    )
    return format_string("/%d", pmod(xxhash64("file_name"), lit(num_subfolders)))


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = folders.get_arrow_filesystem(root)
    for batch in batches:
        for subfolder in set(batch["subfolder"].to_pylist()) - {""}:
            filesystem.create_dir(base_path + subfolder)
        for subfolder, name, mtime_micros, content in zip(*batch.columns):
            path = f"{base_path}{subfolder.as_py()}/{_encode_file_name(name.as_py())}"
            with filesystem.open_output_stream(path, compression=None) as file:
                file.write(content.as_buffer())
            if isinstance(filesystem, fs.LocalFileSystem):
                os.utime(path, ns=(mtime_micros.as_py() * 1000,) * 2)
        yield pa.record_batch({"files": [batch.num_rows]})


def _list_child_paths(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = folders.get_arrow_filesystem(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            paths = (
                f"{path}/{name}"
                for name in _iter_child_names(filesystem, base_path + path)
                if not name.startswith(("_", "."))
            )
            while chunk := list(islice(paths, NAMES_PER_BATCH)):
                yield pa.record_batch({"path": chunk})


def _iter_child_names(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    """Iterate over child names, lazily on a mounted filesystem. Elsewhere Arrow only returns the full listing."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return (entry.name for entry in os.scandir(folder))
    return (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(folder))
    )


def _stat_paths(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = folders.get_arrow_filesystem(root)
    for batch in batches:
        entries = filesystem.get_file_info(
            [base_path + path for path in batch["path"].to_pylist()]
        )
        yield pa.record_batch(
            {
                "path": batch["path"],
                "file_name": [entry.base_name for entry in entries],
                "is_file": [entry.is_file for entry in entries],
                "size_bytes": [entry.size or 0 for entry in entries],
                "modified_second": [
                    (entry.mtime_ns or 0) // 1_000_000_000 for entry in entries
                ],
            }
        )
