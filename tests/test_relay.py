"""Tests for relaying saved snapshots through a topic to the landing directory, using synthetic snapshots."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators.codec import decode_lines, extract_snapshot_events
from skyledger.plans import ingestion, inputs
from skyledger.schemas import EVENT_SCHEMA
from skyledger.session import default_settings
from skyledger.sources import landing, topics
from skyledger.sources.snapshots import read_snapshots, stream_snapshots
from skyledger.sources.tables import Table
from skyledger.streaming import relay, stages
from tests.made_up_broker import MadeUpBroker
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    event,
    write_landing_file,
    save_snapshot,
)


@pytest.fixture
def topic(spark, tmp_path):
    return topics.FolderTopic(spark, str(tmp_path / "topic"))


def relay_snapshots(spark, root, topic, batch_size=None):
    polls_df = stream_snapshots(spark, str(root / "snapshots"))
    relay.relay_polls(
        polls_df, topic, str(root / "landing"), str(root / "checkpoints"), batch_size
    )


def read_landed_addresses(spark, root):
    return sorted(
        decode_lines(landing.read_lines(spark, str(root / "landing")))
        .toArrow()["icao24"]
        .to_pylist()
    )


def test_each_snapshot_file_is_read_as_one_poll(spark, tmp_path):
    save_snapshot(tmp_path, 0, "ab")
    (tmp_path / "cut off.json").write_text('{"time": 1, "states": [')
    polls_df = read_snapshots(spark, str(tmp_path))
    assert (polls_df.count(), extract_snapshot_events(polls_df).count()) == (2, 2)


def test_relay_resumes_from_checkpoint_without_rewriting_files(spark, tmp_path, topic):
    files_by_run = []
    for offset, addresses in enumerate(["ab", "", "c"]):
        save_snapshot(tmp_path / "snapshots", offset, addresses)
        relay_snapshots(spark, tmp_path, topic)
        files_by_run.append(data_files(tmp_path / "landing").items())
    assert files_by_run[0] == files_by_run[1] < files_by_run[2]
    assert read_landed_addresses(spark, tmp_path) == ["a", "b", "c"]


def test_landing_query_consumes_new_messages_and_limits_records_per_file(
    spark, tmp_path, topic
):
    def publish(offset, addresses):
        polls_df = stream_snapshots(
            spark, save_snapshot(tmp_path / "snapshots", offset, addresses)
        )
        relay.publish_polls(polls_df, topic, str(tmp_path / "published"))

    publish(0, "abcde")
    landing_dir = tmp_path / "landing"
    query = relay.land_messages(
        topic.subscribe(), str(landing_dir), str(tmp_path / "landed"), 2, "0.1 seconds"
    ).query
    try:
        query.processAllAvailable()
        publish(1, "f")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        len((landing_dir / name).read_text().splitlines())
        for name in data_files(landing_dir)
    ) == [1, 1, 2, 2]


def test_kafka_topic_publishes_unkeyed_messages_and_reads_from_earliest_offset(
    spark, tmp_path
):
    spark.dataSource.register(MadeUpBroker)
    broker_dir = tmp_path / "server"
    topic = topics.KafkaTopic(
        spark,
        str(broker_dir),
        "events",
        {"kafka.client.id": "test"},
        connector="MadeUpBroker",
    )
    for offset, addresses in enumerate(["ab", "c"]):
        save_snapshot(tmp_path / "snapshots", offset, addresses)
        relay_snapshots(spark, tmp_path, topic, batch_size=100)
    assert read_landed_addresses(spark, tmp_path) == ["a", "b", "c"]
    expected_options = {
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "100",
        "kafka.client.id": "test",
    }
    assert (
        expected_options.items()
        <= json.loads((broker_dir / "subscription.json").read_text()).items()
    )


def test_session_config_selects_kafka_or_folder_topic(spark):
    assert topics.configured_topic(spark, "folder") == topics.FolderTopic(
        spark, "folder"
    )
    with default_settings(
        spark,
        {topics.SERVERS_SETTING: "example.org:9092", topics.TOPIC_SETTING: "events"},
    ):
        assert topics.configured_topic(spark, "folder") == topics.KafkaTopic(
            spark, "example.org:9092", "events"
        )
        with default_settings(
            spark, {f"{topics.OPTION_PREFIX}kafka.group.id": "landers"}
        ):
            assert topics.configured_topic(spark, "folder").options == {
                "kafka.group.id": "landers"
            }


def test_late_file_with_old_modification_time_is_ingested(spark, tmp_path):
    raw_table = Table(spark, str(tmp_path / "raw"), EVENT_SCHEMA)
    for name, mtime in [("new.json", 1_700_000_000), ("old.json", 1_600_000_000)]:
        landing_dir = write_landing_file(tmp_path / "landing", name, [event()])
        os.utime(Path(landing_dir, name), (mtime, mtime))
        stages.ingest_landing(landing_dir, raw_table, str(tmp_path / "checkpoint"))
    assert raw_table.read().count() == 2


def test_inventory_includes_empty_and_nested_files_but_skips_metadata_files(
    spark, tmp_path
):
    for name, text in {
        "empty.json": "",
        "a/b/deep.json": "é\n",
        "_SUCCESS": "",
        ".x.crc": "x",
        "_log/0": "x",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
        os.utime(tmp_path / name, (1000.75, 1000.75))
    expected = [("empty.json", 0, at(1000)), ("deep.json", 3, at(1000))]
    assert_same_rows(landing.list_files(spark, str(tmp_path)), expected)


def test_flat_directory_file_lookups_are_distributed_across_all_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "NAMES_PER_BATCH", 64)
    for i in range(1000):
        (tmp_path / f"{i}.json").touch()
    partition_counts = dict(
        landing.list_files(spark, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_counts.values()) == 1000
        and len(partition_counts) == spark.sparkContext.defaultParallelism
    )


def test_inventory_shards_files_across_small_subdirectories(
    spark, tmp_path, monkeypatch, folder_of
):
    names = [f"{i}.json" for i in range(600)]
    data_dir = folder_of(
        landing_files=[
            {"file_name": name, "landed_at": at(1000), "file_text": ""}
            for name in names
        ]
    )
    monkeypatch.setattr(inputs, "scratch_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(landing, "FILES_PER_SUBFOLDER", 4, raising=False)
    assert_same_rows(
        ingestion.landing_inventory(spark, data_dir),
        [(name, 0, at(1000)) for name in names],
    )
    assert 0 < max(len(files) for _, _, files in os.walk(tmp_path)) <= 16
