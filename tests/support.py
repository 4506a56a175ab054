"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.plans.catalogue import with_shared_relations
from skyledger.schemas import EVENT_SCHEMA
from skyledger.sources.datasets import DATASETS

# 2024-01-01 00:00:00 UTC, a Monday.
MIDNIGHT_EPOCH_SECONDS = 1_704_067_200


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def event(offset: int | None = 0, icao24: str | None = "a1", **fields) -> dict:
    """Build a valid airborne event ``offset`` seconds after ``MIDNIGHT_EPOCH_SECONDS``."""
    event_time = None if offset is None else MIDNIGHT_EPOCH_SECONDS + offset
    return {
        "event_time": event_time,
        "icao24": icao24,
        "latitude": 10.0,
        "longitude": 20.0,
        "on_ground": False,
    } | fields


def write_landing_file(folder: Path, name: str, events: Iterable[dict]) -> str:
    """Write events to a JSON Lines file in the landing directory and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(map(json.dumps, events)))
    return str(folder)


def save_snapshot(folder: Path, offset: int, addresses: Iterable[str]) -> str:
    """Write a synthetic provider response for the given aircraft and return the directory path."""
    state_values = [
        None,
        None,
        20.0,
        10.0,
        1000.0,
        False,
        200.0,
        90.0,
        0.0,
        None,
        1100.0,
        "1000",
    ]
    states = [[address, f"{address}1  ", "X", *state_values] for address in addresses]
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{offset}.json").write_text(
        json.dumps(
            {"time": MIDNIGHT_EPOCH_SECONDS + offset, "states": states}, indent=1
        )
    )
    return str(folder)


def uncommit_last_batch(checkpoint: str | Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return _to_utc_table(result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(result)), key=_row_sort_key
    )


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = DATASETS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows. The query may reference shared relations such as ``track_points``."""
    return collect_dicts(run_sql(data_dir, with_shared_relations(sql)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert rows match in any order, with 1e-9 float tolerance. For two tables, also check column names and types."""
    actual = _to_utc_table(actual)
    if isinstance(expected, DataFrame | pa.Table):
        expected = _to_utc_table(expected)
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        expected = collect_sorted_tuples(expected)
    actual, expected = collect_sorted_tuples(actual), sorted(
        expected, key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def data_files(folder: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time, for detecting rewrites."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    data_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (Path(folder) / path).stat().st_mtime_ns for path in data_paths}


def great_circle_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value.isoformat() if isinstance(value, datetime) else value)
        for value in row
        if not _is_float(value)
    ]
    return (
        non_floats,
        [f"{value + 0.0:.6f}" for value in row if _is_float(value)],
        [value is None for value in row],
    )


def _is_float(value: object) -> bool:
    return isinstance(value, float)


def _values_match(a: object, b: object) -> bool:
    if _is_float(a) and _is_float(b):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
