"""Batch ingestion jobs for the Bronze layer."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.payload import REQUIRED_FIELDS
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import bronze
from tillwatch.operators.bronze import ENVELOPE_COLUMNS, POSITION_COLUMNS
from tillwatch.plans.common import open_layers, read_messages
from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.inputs import read_input, repartition_single_file
from tillwatch.sources.layers import Layers
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import (
    AppendTable,
    append_routed,
    batch_part,
    replace_table,
)
from tillwatch.streaming.bronze import store_messages

logger = logging.getLogger(__name__)

OFFSETS_LOST_AT = datetime(2024, 1, 20)

_BUFFER_POSITION_SCHEMA = "batch_id bigint, element_index int"
_UNREADABLE_SCHEMA = f"""
    {_BUFFER_POSITION_SCHEMA}, ingestion_timestamp timestamp_ntz, problem string, raw_payload string, ingestion_date date"""
_LOAD_NUMBER_FIELD = "load_number int"


def bronze_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load a topic dump into the Bronze and dead-letter tables in one batch, skipping messages already loaded.

    Messages are keyed by partition, offset and ingestion time, so dumps may overlap and loads are idempotent.
    """
    tables = open_layers(spark, folder)
    messages = _filter_new_messages(
        read_messages(spark, data_dir), tables, ENVELOPE_COLUMNS
    )
    counts = store_messages(
        bronze.classify_messages(messages),
        tables.bronze,
        tables.dead_letters,
        batch_part("dump"),
    )
    logger.info("Dump: %d consumed and %d errors", counts["consumed"], counts["errors"])
    return bronze.with_flag_columns(tables.bronze.read())


def bronze_dq_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality issues in each Bronze row, for the upstream producer teams."""
    bronze_rows = bronze.to_bronze_rows(
        bronze.decode(read_messages(spark, data_dir), *REQUIRED_FIELDS)
    )
    return bronze_rows.select(
        *ENVELOPE_COLUMNS,
        "transaction_id",
        F.explode("data_quality_flags").alias("field", "issue"),
    )


def bronze_dead_letter(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the messages rejected by Bronze to a dead-letter folder, with the reason for each."""
    rejected = bronze.dead_letters(
        bronze.decode(read_messages(spark, data_dir), "transaction_id")
    )
    return replace_table(rejected, output_folder(spark, folder))


def bronze_batch_flatten(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Append the messages in flushed buffers to Bronze, routing unparseable buffers and elements to a separate table.

    Elements are keyed by batch id, flush time and element index, so those already loaded are skipped.
    """
    tables = open_layers(spark, folder)
    bronze_table = tables.bronze.with_columns(_BUFFER_POSITION_SCHEMA)
    unreadable_table = AppendTable(
        spark,
        tables.path("unreadable_buffers"),
        _UNREADABLE_SCHEMA,
        bronze_table.partition_by,
    )
    buffers = repartition_single_file(
        read_input(spark, data_dir, "flush_batches"), data_dir, "flush_batches"
    )
    elements = bronze.explode_buffers(buffers)
    is_buffered = F.col("batch_id").isNotNull()
    if not (bronze_table.is_empty() and unreadable_table.is_empty()):
        existing = union_by_name(bronze_table.read(), unreadable_table.read()).filter(
            is_buffered
        )
        position_keys = ["batch_id", "element_index"]
        elements = bronze.filter_new_rows(
            elements, existing, [*position_keys, "ingestion_timestamp"]
        )

    route = F.when(F.col("problem").isNull(), "loaded").otherwise("aside")
    counts = append_routed(
        elements,
        route,
        {"loaded": bronze_table, "aside": unreadable_table},
        batch_part("buffers"),
    )
    logger.info(
        "Buffers: %d messages loaded, %d buffers and elements set aside",
        counts["loaded"],
        counts["aside"],
    )
    bronze_rows = bronze_table.read().filter(is_buffered)
    return bronze_rows.select(
        "batch_id",
        "element_index",
        *ENVELOPE_COLUMNS,
        "raw_payload",
        "transaction_id",
        *bronze.flag_columns(),
    )


def merge_into_bronze(messages: DataFrame, tables: Layers, load_number: int) -> int:
    """Insert new messages into Bronze, deduplicated by partition and offset and tagged with ``load_number``.

    Corrupt messages go to the dead-letter table. Returns the number of rows inserted into Bronze.
    """
    new_messages = _filter_new_messages(
        messages, tables, POSITION_COLUMNS
    ).dropDuplicates(list(POSITION_COLUMNS))
    classified = bronze.classify_messages(
        new_messages.withColumn("load_number", F.lit(load_number))
    )
    counts = store_messages(
        classified,
        tables.bronze.with_columns(_LOAD_NUMBER_FIELD),
        tables.dead_letters,
        batch_part("merge"),
    )
    logger.info(
        "Load %d inserted %d messages and %d dead letters",
        load_number,
        counts["consumed"],
        counts["errors"],
    )
    return counts["consumed"]


def bronze_replay_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    lost_at: datetime = OFFSETS_LOST_AT,
) -> DataFrame:
    """Load the topic up to ``lost_at``, then replay it from the earliest offset without writing duplicates."""
    tables = open_layers(spark, folder)
    messages = read_messages(spark, data_dir, for_parsing=False)
    merge_into_bronze(
        messages.filter(F.col("ingestion_timestamp") < timestamp_literal(lost_at)),
        tables,
        load_number=1,
    )
    merge_into_bronze(messages, tables, load_number=2)
    return (
        tables.bronze.with_columns(_LOAD_NUMBER_FIELD)
        .read()
        .select(*ENVELOPE_COLUMNS, "transaction_id", "load_number")
    )


def _filter_new_messages(
    messages: DataFrame, tables: Layers, keys: Sequence[str]
) -> DataFrame:
    if tables.bronze.is_empty() and tables.dead_letters.is_empty():
        return messages
    return bronze.filter_new_rows(messages, tables.topic_messages(), keys)
