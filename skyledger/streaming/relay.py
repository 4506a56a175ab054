"""Data lake ingestion: publish poll responses to a topic, then write topic messages to landing files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.operators.codec import (
    encode_messages,
    message_lines,
    extract_snapshot_events,
)
from skyledger.sources.landing import LINES_PER_FILE, line_sink
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import StageRun, run_stage


def publish_polls(
    polls: DataFrame, topic: Topic, checkpoint: str, interval: str | None = None
) -> StageRun:
    """Publish one JSON message per aircraft in each poll. Failed and malformed polls are skipped."""

    def to_messages(responses: DataFrame) -> DataFrame:
        return encode_messages(
            extract_snapshot_events(responses), published_at=col("polled_at")
        )

    return run_stage(polls, to_messages, topic.sink, checkpoint, interval)


def land_messages(
    messages: DataFrame,
    landing: str,
    checkpoint: str,
    lines_per_file: int = LINES_PER_FILE,
    interval: str | None = None,
) -> StageRun:
    """Write each delivered message as one JSON line to new landing files of at most ``lines_per_file`` lines.

    ``interval`` is the maximum wait between batches. The batch size is configured on the subscription.
    """
    sink = partial(line_sink, folder=landing, lines_per_file=lines_per_file)
    return run_stage(messages, message_lines, sink, checkpoint, interval)


def relay_polls(
    polls: DataFrame,
    topic: Topic,
    landing: str,
    checkpoint_root: str,
    batch_size: int | None = None,
) -> dict[str, StageRun]:
    """Publish new polls, then write the topic's messages since the last checkpoint to landing files."""
    return {
        "publish": publish_polls(polls, topic, f"{checkpoint_root}/publish"),
        "land": land_messages(
            topic.subscribe(batch_size), landing, f"{checkpoint_root}/land"
        ),
    }
