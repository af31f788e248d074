"""Tests for Kafka settings and record schemas, run without a broker. The address and password are dummy values."""

import pytest
from pyspark.sql.types import StructType

from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.kafka import KafkaTopic, as_records, as_topic_messages

SETTINGS = """
# a comment
topic = payments
bootstrap.servers=broker.example:9092
sasl.jaas.config=Login required password="made=up";
"""


def test_loads_settings_from_file_and_omits_password_from_repr(tmp_path):
    (tmp_path / "client.properties").write_text(SETTINGS)
    topic = KafkaTopic.from_file(tmp_path / "client.properties")
    assert topic.reader_options(tasks=64, messages_per_batch=100) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.sasl.jaas.config": 'Login required password="made=up";',
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "100",
    }
    assert "made=up" not in repr(topic)
    assert topic.reader_options(tasks=2)["maxOffsetsPerTrigger"] == "1000000"


def test_rejects_incomplete_settings(tmp_path):
    (tmp_path / "client.properties").write_text("topic=payments")
    with pytest.raises(ValueError, match="bootstrap.servers"):
        KafkaTopic.from_file(tmp_path / "client.properties")


def test_records_round_trip_through_topic_messages(spark):
    key_value_pairs = [(b"U1", '{"location": "Ébrunaw"}'.encode()), (None, None)]
    records_df = spark.createDataFrame(
        [(*record, 2, 2**40, None) for record in key_value_pairs],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = as_topic_messages(records_df)
    expected_schema = StructType.fromDDL(
        f"{SCHEMAS['topic_messages']}, published_at timestamp"
    )
    assert messages_df.schema.simpleString() == expected_schema.simpleString()
    assert as_records(messages_df).collect() == key_value_pairs
