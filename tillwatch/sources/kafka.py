"""Kafka source and sink for the transaction topic. Requires the ``spark-sql-kafka`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A topic, and the settings of its client, such as ``bootstrap.servers`` and ``sasl.jaas.config``."""

    name: str
    client: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "KafkaTopic":
        """Load ``topic`` and the client settings from a ``key=value`` file, to keep secrets off the command line."""
        lines = (
            line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
        )
        entries = (
            line.partition("=") for line in lines if line and not line.startswith("#")
        )
        settings = {key.strip(): value.strip() for key, _, value in entries}
        if missing := {"topic", "bootstrap.servers"} - settings.keys():
            raise ValueError(f"{path} lacks {' and '.join(sorted(missing))}")
        return cls(settings.pop("topic"), settings)

    def reader_options(
        self, tasks: int, messages_per_batch: int | None = None
    ) -> dict[str, str]:
        """Return options to read from the earliest offset with at least ``tasks`` tasks, whatever the partition count.

        Micro-batches are limited to ``messages_per_batch``, which by default scales with ``tasks``.
        """
        return self._client_options() | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            "maxOffsetsPerTrigger": str(
                messages_per_batch or tasks * _BATCH_MESSAGES_PER_TASK
            ),
        }

    def stream(
        self, spark: SparkSession, messages_per_batch: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream in the ``topic_messages`` format."""
        options = self.reader_options(
            spark.sparkContext.defaultParallelism, messages_per_batch
        )
        return as_topic_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages, such as repaired dead letters. Task retries may resend some; Silver deduplicates them."""
        as_records(messages_df).write.format("kafka").options(
            **self._client_options(), topic=self.name
        ).save()

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{key}": value for key, value in self.client.items()}


def as_topic_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``topic_messages`` plus ``published_at``. Ingestion time is the micro-batch time."""
    return records_df.select(
        F.col("offset").alias("source_offset"),
        F.col("partition").alias("source_partition"),
        F.localtimestamp().alias("ingestion_timestamp"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message"),
        F.col("timestamp").alias("published_at"),
    )


def as_records(messages_df: DataFrame) -> DataFrame:
    """Convert the ``message_key`` and ``message`` columns to Kafka records."""
    return messages_df.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("message").cast("binary").alias("value"),
    )
