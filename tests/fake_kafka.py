"""A file-backed fake of Spark's Kafka connector, with the same schema and options."""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_records(options):
    topic = options.get("subscribe") or options["subscribePattern"]
    now = datetime.now(UTC)
    files = sorted(Path(options["folder"]).glob(f"{topic}-*"))
    return [
        (None, file.read_bytes(), topic, 0, offset, now, 0)
        for offset, file in enumerate(files)
    ]


class _ConnectorBase:
    def __init__(self, options):
        self.options = options
        Path(options["folder"], "options.json").write_text(json.dumps(dict(options)))


class _Writer(_ConnectorBase, DataSourceWriter):
    def write(self, rows):
        for (value,) in rows:
            Path(
                self.options["folder"], f"{self.options['topic']}-{uuid4()}"
            ).write_bytes(value)
        return WriterCommitMessage()


class _Reader(_ConnectorBase, DataSourceReader):
    def read(self, partition):
        return iter(_read_records(self.options))


class _StreamReader(_ConnectorBase, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        end = {"next": len(_read_records(self.options))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.options)[start["next"] : end["next"]])


class FakeKafka(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>" and not overwrite
        return _Writer(self.options)

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)
