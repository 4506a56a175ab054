"""Audits of landing files, given as rows of ``file_name``, ``landed_at`` and ``file_text``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    map_keys,
    map_values,
    pmod,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
    unhex,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType

from skyledger.functions.text import parse_json_object
from skyledger.operators.codec import with_pushdown_barrier
from skyledger.schemas import EVENT_SCHEMA

JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "s"
# Maps a value's first character to its type, after strings are prefixed and numbers are normalised to start with 0.
JSON_TYPES = {
    STRING_MARKER: "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}

LINE_SALT_BUCKETS = 1024


def split_file_lines() -> Column:
    """Split ``file_text`` into lines, dropping those that are empty or contain only spaces."""
    return F.filter(split("file_text", "\n"), lambda line: trim(line) != "")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Return one row of ``file_name``, ``landed_at`` and ``line`` for each line from ``split_file_lines``."""
    return files.select(
        "file_name", "landed_at", explode(split_file_lines()).alias("line")
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report every top-level field name and JSON type in the files, plus one row for lines that are not objects.

    If a field name is duplicated within a line, its last value is used.
    """
    names = col("names")
    position = col("position")
    line_schemas = _count_line_schemas(files).withColumn(
        "has_repeats", size(array_distinct(names)) < size(names)
    )
    entries = line_schemas.select(
        "*", posexplode_outer(names).alias("position", "name")
    )
    is_overridden = col("has_repeats") & array_contains(
        F.slice(names, position + 2, size(names)), col("name")
    )
    fields = entries.filter(names.isNull() | (position.isNotNull() & ~is_overridden))

    type_map = create_map(
        *(lit(text) for entry in JSON_TYPES.items() for text in entry)
    )
    json_type = coalesce(
        type_map[substr("initials", position + 1, lit(1))], lit("malformed")
    )
    field_stats = fields.groupBy(
        substr("name", lit(2)).alias("field_name"), json_type.alias("json_type")
    ).agg(
        F.sum("count").alias("line_count"),
        count_distinct("file_name").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    is_declared = (
        col("field_name").isin(EVENT_SCHEMA.names).eqNullSafe(True).alias("declared")
    )
    return field_stats.select(
        "field_name",
        "json_type",
        is_declared,
        "line_count",
        "file_count",
        "first_landed_at",
        "last_landed_at",
    )


def _count_line_schemas(files: DataFrame) -> DataFrame:
    """Count each file's lines by schema: the prefixed field ``names`` and the values' first characters, ``initials``.

    Both are null for lines that are not objects. A file has few distinct schemas, regardless of its line count.
    """
    # "12" and 12 are indistinguishable when parsed as strings, so prefix every JSON string, including field names.
    prefixed_line = regexp_replace("line", JSON_STRING_PATTERN, f'"{STRING_MARKER}$1"')
    fields = with_pushdown_barrier(
        parse_json_object(prefixed_line, MapType(StringType(), StringType()))
    )
    initials = array_join(
        transform(map_values("fields"), lambda value: substring(value, 1, 1)), "", "n"
    )
    schema_cols = map_keys("fields").alias("names"), translate(
        initials, "-123456789", "0" * 10
    ).alias("initials")
    return (
        explode_file_lines(files)
        .withColumn("fields", fields)
        .groupBy("file_name", "landed_at", *schema_cols)
        .count()
    )


def replayed_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate lines from an earlier file, comparing files by landing time and then name.

    Lines are shuffled as SHA-256 digests, salted by file to limit skew from lines found in many files. A line's
    earliest file is computed per salt bucket, then across buckets, and joined back on digest and salt.
    """
    lines = files.select(
        struct("landed_at", "file_name").alias("file"),
        split_file_lines().alias("lines"),
    )
    digests = lines.select(
        "file", size("lines").cast("bigint").alias("line_count"), "lines"
    ).select(
        "file",
        "line_count",
        pmod(xxhash64("file"), LINE_SALT_BUCKETS).alias("salt"),
        explode(transform("lines", lambda line: unhex(sha2(line, 256)))).alias(
            "digest"
        ),
    )
    file_ranges = digests.groupBy("digest", "salt").agg(
        F.min("file").alias("earliest"), F.max("file").alias("latest")
    )
    sources = (
        file_ranges.withColumn(
            "source", F.min("earliest").over(Window.partitionBy("digest"))
        )
        .filter(col("latest") > col("source"))
        .select("digest", "salt", "source")
    )
    replays = digests.join(sources, ["digest", "salt"]).filter(
        col("file") > col("source")
    )
    return replays.groupBy("file.file_name", "line_count").agg(
        count("*").alias("replayed_lines"),
        (count("*") == col("line_count")).alias("fully_replayed"),
        F.min("source")["file_name"].alias("first_source"),
    )
