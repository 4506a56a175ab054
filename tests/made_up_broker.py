"""A fake Spark Kafka connector for tests, backed by a directory of hex-encoded messages."""

import json
import sys
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpBroker(DataSource):
    def schema(self):
        return "key binary, value binary, timestamp timestamp"

    def streamWriter(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>"
        return Producer(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        broker_dir = Path(self.options["kafka.bootstrap.servers"])
        (broker_dir / "subscription.json").write_text(json.dumps(dict(self.options)))
        return Consumer(broker_dir / self.options["subscribe"])


class Producer(DataSourceStreamWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, iterator):
        self.topic.mkdir(parents=True, exist_ok=True)
        (self.topic / str(time.time_ns())).write_text(
            " ".join(row.value.hex() for row in iterator)
        )
        return WriterCommitMessage()


class Consumer(SimpleDataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        messages = self.messages()
        return iter(messages[start["offset"] :]), {"offset": len(messages)}

    def readBetweenOffsets(self, start, end):
        return iter(self.messages()[start["offset"] : end["offset"]])

    def messages(self):
        values = [
            value
            for file in sorted(self.topic.iterdir())
            for value in file.read_text().split()
        ]
        return [
            (None, bytes.fromhex(value), datetime(2024, 1, 1, tzinfo=UTC))
            for value in values
        ]
