from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from skyledger.functions.epoch import DAY, MIN_EPOCH_SECONDS
from skyledger.schemas import EVENT_SCHEMA, OBSERVATION_KEY
from skyledger.sources import datasets
from skyledger.sources.merges import insert_new, upsert
from skyledger.sources.tables import Table, by_epoch_seconds_day
from skyledger.streaming.runner import run_stream
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    data_files,
    event,
    create_df,
)

FOUR_DAY_EVENTS = [
    event(0),
    event(DAY),
    event(None),
    event(MIN_EPOCH_SECONDS - MIDNIGHT_EPOCH_SECONDS),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "events"),
        EVENT_SCHEMA,
        by_epoch_seconds_day("event_time"),
    )
    table.append(create_df(spark, FOUR_DAY_EVENTS))
    return table


@pytest.fixture
def copy(spark, tmp_path, table):
    """Return a copy of the table written by a streaming query."""
    sink_table = Table(spark, str(tmp_path / "copy"), EVENT_SCHEMA, table.partitioning)
    run_stream(table.stream(), sink_table.sink, str(tmp_path / "checkpoint"))
    return sink_table


def test_unwritten_table_is_empty_but_missing_dataset_raises(spark, tmp_path):
    assert_same_rows(
        Table(spark, str(tmp_path / "new"), EVENT_SCHEMA).read(), create_df(spark, [])
    )
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, str(tmp_path), "raw_events")


def test_large_single_file_json_dataset_is_repartitioned_without_data_loss(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(datasets, "JSON_BYTES_PER_TASK", 1)
    repartitioned_df = datasets.read_json_dataset(spark, sample_dir, "topic_messages")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        repartitioned_df, datasets.read_dataset(spark, sample_dir, "topic_messages")
    )


def test_reads_selected_partitions_including_null_partition(spark, table, copy):
    for source_table in (table, copy):
        assert source_table.partitions() == {
            date(2024, 1, 1),
            date(2024, 1, 2),
            None,
            date(1, 1, 1),
        }
        assert_same_rows(
            source_table.read_partitions({None, date(1, 1, 1), date(2030, 1, 1)}),
            create_df(spark, FOUR_DAY_EVENTS[2:]),
        )
        assert source_table.read_partitions(set()).isEmpty()


def test_replace_drops_old_partitions_and_can_read_from_target_table(spark, table):
    table.replace(table.read().filter(col("event_time") == MIDNIGHT_EPOCH_SECONDS))
    assert_same_rows(table.read(), create_df(spark, [event(0)]))


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = table.read().withColumn(
        "squawk", raise_error("made-up failure").cast("string")
    )
    for replace in (table.replace, table.replace_partitions):
        with pytest.raises(PySparkException, match="made-up failure"):
            replace(failing_df)
        assert_same_rows(table.read(), create_df(spark, FOUR_DAY_EVENTS))


def test_insert_new_adds_each_key_once_without_rewriting_files(spark, table):
    files_before = data_files(table.path)
    for _ in range(2):
        insert_new(
            table,
            create_df(spark, [event(0, squawk="new"), event(None), event(5), event(5)]),
            OBSERVATION_KEY,
        )
    assert_same_rows(table.read(), create_df(spark, [*FOUR_DAY_EVENTS, event(5)]))
    assert files_before.items() < data_files(table.path).items()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = data_files(table.path)
    updates = [event(0, squawk="new"), event(5)]
    upsert(table, create_df(spark, updates), OBSERVATION_KEY)
    assert_same_rows(table.read(), create_df(spark, updates + FOUR_DAY_EVENTS[1:]))
    rewritten_files = files_before.items() ^ data_files(table.path).items()
    assert {Path(name).parent.name for name, _ in rewritten_files} == {
        "utc_day=2024-01-01"
    }


def test_append_does_not_commit_orphan_files_from_interrupted_append(spark, table):
    [data_file] = Path(table.path, "utc_day=2024-01-01").glob("*.parquet")
    task_output_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000/utc_day=2024-01-01"
    )
    task_output_dir.mkdir(parents=True)
    (task_output_dir / "left-over.parquet").write_bytes(data_file.read_bytes())
    table.append(create_df(spark, [event(5)]))
    assert_same_rows(table.read(), create_df(spark, [*FOUR_DAY_EVENTS, event(5)]))


def test_reads_ignore_uncommitted_streaming_files(spark, copy):
    [committed_file] = Path(copy.path, "utc_day=2024-01-01").glob("*.parquet")
    committed_file.with_name("left-over.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert_same_rows(copy.read(), create_df(spark, FOUR_DAY_EVENTS))
    assert copy.read_partitions({date(2024, 1, 1)}).count() == 1


def test_streaming_table_rejects_writes_that_would_be_lost(
    spark, tmp_path, table, copy
):
    with pytest.raises(ValueError, match="another checkpoint"):
        run_stream(table.stream(), copy.sink, str(tmp_path / "new checkpoint"))
    with pytest.raises(ValueError, match="past its log"):
        copy.append(create_df(spark, [event(5)]))
