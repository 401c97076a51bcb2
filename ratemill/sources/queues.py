"""The queue between publisher and ingest: a Kafka topic, or a folder of Parquet files.

Both implementations read and write the :data:`ratemill.schemas.MESSAGES` schema.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_millis

from ratemill import schemas
from ratemill.functions.times import to_utc_ntz
from ratemill.sources.files import Folder

_START_FILE = "queue-start.json"
_NUMBER_HEADER = "msg_offset"
_BATCH_BYTES_PER_CORE = 128 * 2**20


def max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files, splitting a large backlog into micro-batches sized for the cluster."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    return reader.parquet(path)


class StartPosition(StrEnum):
    """The starting position for a job's first run. Later runs resume from its checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class FolderQueue:
    """A queue backed by a folder of message files. ``options`` are passed to the Parquet writer."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").options(**self.options).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def stream(
        self, checkpoint: str, start: StartPosition = StartPosition.EARLIEST
    ) -> DataFrame:
        """Stream messages for the job whose checkpoint location is ``checkpoint``."""
        Folder(self.spark, self.path).create()
        messages = stream_files(self.spark, self.path, schemas.MESSAGES)
        return messages.filter(self._after_start(checkpoint, StartPosition(start)))

    def _after_start(self, checkpoint: str, start: StartPosition) -> Column:
        """Save the start position on the first run and return a predicate for files added since.

        The predicate uses only file metadata, so skipped backlog files are never opened.
        """
        checkpoint_folder = Folder(self.spark, checkpoint)
        if not checkpoint_folder.has(_START_FILE):
            queue_folder = Folder(self.spark, self.path)
            backlog = (
                queue_folder.modification_times()
                if start is StartPosition.LATEST
                else {}
            )
            latest_mtime = max(backlog.values(), default=0)
            files = [name for name, mtime in backlog.items() if mtime == latest_mtime]
            checkpoint_folder.add_text(
                _START_FILE, json.dumps({"time": latest_mtime, "files": files})
            )
        cutoff = json.loads(checkpoint_folder.read_text(_START_FILE))
        file_mtime = unix_millis("_metadata.file_modification_time")
        return (file_mtime >= cutoff["time"]) & ~col("_metadata.file_name").isin(
            cutoff["files"]
        )


@dataclass(frozen=True)
class KafkaQueue:
    """A Kafka topic. Requires Spark's connector and options such as ``kafka.bootstrap.servers``."""

    spark: SparkSession
    topic: str
    options: Mapping[str, str] = field(repr=False)

    def publish(self, messages: DataFrame) -> None:
        records = messages_to_kafka(messages)
        records.write.format("kafka").options(**self.options, topic=self.topic).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.options, subscribe=self.topic
        )
        return messages_from_kafka(reader.load(includeHeaders=True))

    def stream(
        self, checkpoint: str, start: StartPosition = StartPosition.EARLIEST
    ) -> DataFrame:
        """Stream messages from the topic. The connector checkpoints the starting offsets itself."""
        reader = self.spark.readStream.format("kafka").options(
            **self.options,
            subscribe=self.topic,
            startingOffsets=StartPosition(start).value,
        )
        return messages_from_kafka(reader.load(includeHeaders=True))


Queue = FolderQueue | KafkaQueue


def messages_to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing the publisher's ``msg_offset`` in a header."""
    header = f"struct('{_NUMBER_HEADER}' AS key, binary(string(msg_offset)) AS value)"
    return messages.selectExpr(
        "msg_key AS key", "msg_value AS value", f"array({header}) headers"
    )


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without a valid offset header, use the Kafka offset."""
    header = f"get(filter(headers, header -> header.key = '{_NUMBER_HEADER}'), 0).value"
    return records.select(
        expr(f"coalesce(try_cast(string({header}) AS bigint), offset) AS msg_offset"),
        to_utc_ntz("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
