"""Filesystem helpers built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, using Spark's default scheme if it has none."""
    return resolve_path(spark, location)[1].toString()


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a ``qualify_path`` URI, for Python workers, which have no session."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether the location is on a mounted filesystem rather than in HDFS or an object store."""
    return qualify_path(spark, location).startswith("file:")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a directory. The location must exist."""
    filesystem, path = resolve_path(spark, location)
    status = filesystem.getFileStatus(path)
    return status.getLen() if status.isFile() else None


def ensure_folder(spark: SparkSession, location: str) -> str:
    """Create the directory if it is missing, since a file stream cannot start on a nonexistent path."""
    filesystem, path = resolve_path(spark, location)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
    return location


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    filesystem, path = resolve_path(spark, location)
    filesystem.create(path).close()


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, location)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )
