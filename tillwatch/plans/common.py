"""Input readers and the default report time shared by the jobs.

A job's data directory can contain input tables, a deployment, or both. If an input table is missing,
the reader falls back to the stored layer that holds the same data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.bronze import ENVELOPE_COLUMNS, extract_typed_column
from tillwatch.operators.silver import enrich
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import read_input, repartition_single_file
from tillwatch.sources.layers import Layers
from tillwatch.sources.scratch import output_folder

# Job results never depend on the wall clock. This is used as the current time unless the caller passes ``as_of``.
REPORT_TIME = datetime(2024, 1, 30, 18, 30)


def read_messages(
    spark: SparkSession, data_dir: str, *, for_parsing: bool = True
) -> DataFrame:
    """Read the topic messages. Pass ``for_parsing=False`` to skip repartitioning if the job shuffles before parsing."""
    if _should_fall_back_to_layer(spark, data_dir, "bronze", "topic_messages"):
        return Layers(spark, data_dir).topic_messages()
    messages = read_input(spark, data_dir, "topic_messages")
    return repartition_topic(messages, data_dir) if for_parsing else messages


def repartition_topic(messages: DataFrame, data_dir: str) -> DataFrame:
    """Apply :func:`repartition_single_file` by ingestion date, so a load writes one file per date, not per date and task."""
    ingestion_day = F.unix_date(F.col("ingestion_timestamp").cast("date"))
    return repartition_single_file(
        messages, data_dir, "topic_messages", keep_together=ingestion_day
    )


def read_bronze(
    spark: SparkSession, data_dir: str, column: str = "transaction_id"
) -> DataFrame:
    """Read the Bronze envelope columns and one typed column. Reading from a stored Bronze table needs no parsing."""
    if _should_fall_back_to_layer(spark, data_dir, "bronze", "topic_messages"):
        return Layers(spark, data_dir).bronze.read().select(*ENVELOPE_COLUMNS, column)
    return extract_typed_column(read_messages(spark, data_dir), column)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transaction history without filtering or scoring it."""
    if _should_fall_back_to_layer(spark, data_dir, "silver", "card_transactions"):
        return Layers(spark, data_dir).silver.read_as("card_transactions")
    return read_input(spark, data_dir, "card_transactions")


def read_silver(spark: SparkSession, data_dir: str, *, live: bool = False) -> DataFrame:
    """Read the typed transactions with Silver rules applied. Views need ``live=True`` to reflect later loads."""
    if _should_fall_back_to_layer(spark, data_dir, "silver", "card_transactions"):
        table = Layers(spark, data_dir).silver
        return table.live() if live else table.read()
    return enrich(read_input(spark, data_dir, "card_transactions"))


def read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of when each transaction was written to Silver."""
    if _should_fall_back_to_layer(spark, data_dir, "silver", "silver_writes"):
        return Layers(spark, data_dir).silver.read_as("silver_writes")
    return read_input(spark, data_dir, "silver_writes")


def open_layers(spark: SparkSession, folder: str | None = None) -> Layers:
    """Open the deployment in ``folder``, or a new one in scratch space if no folder is given."""
    return Layers(spark, output_folder(spark, folder))


def _should_fall_back_to_layer(
    spark: SparkSession, data_dir: str, layer: str, table: str
) -> bool:
    folder = Folder(spark, data_dir)
    return not (folder / f"{table}.parquet").exists() and (folder / layer).exists()
