"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.session import shuffle_tasks
from tillwatch.sources.folders import Folder

SCHEMAS = {
    "topic_messages": """
        source_offset bigint, source_partition int, ingestion_timestamp timestamp_ntz,
        message_key string, message string""",
    "flush_batches": "batch_id bigint, flushed_at timestamp_ntz, batch_json string",
    "silver_writes": "transaction_id string, silver_processed_time timestamp_ntz",
    "card_transactions": """
        row_id bigint, transaction_id string, user_id string, name string, credit_card string,
        amount decimal(15,2), location string, event_time timestamp_ntz, device_id string,
        ip_address string, merchant string, category string, is_fraud_simulated boolean,
        bronze_ingestion_time timestamp_ntz, silver_processed_time timestamp_ntz""",
    "outlier_reviews": """
        review_id bigint, transaction_id string, reviewer string, reviewed_at timestamp_ntz,
        is_reviewed boolean, notes string""",
    "query_history": """
        query_id bigint, user_name string, role_name string, query_text string, start_time timestamp_ntz,
        rows_produced bigint, execution_status string, execution_time bigint""",
    "role_members": """
        grant_id bigint, user_name string, role_name string,
        granted_at timestamp_ntz, revoked_at timestamp_ntz""",
    "known_locations": "location string",
}

# By default Spark silently skips files a week older than the newest one, which can drop restored or copied files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}

_MIN_ROWS_PER_TASK = 100
_BATCH_BYTES_PER_TASK = 256 * 2**20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_options: Mapping[str, int]
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. Files added later are picked up."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, **batch_options
    )
    # The file source requires a directory or a glob; a glob matches both a single file and a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int]:
    """Return file stream options that limit a micro-batch to ``files_per_batch``, or to what the cluster can cache."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_tasks(spark))
    return {"maxBytesPerTrigger": num_tasks * _BATCH_BYTES_PER_TASK}


def repartition_single_file(
    rows: DataFrame, data_dir: str, name: str, *, keep_together: Column | None = None
) -> DataFrame:
    """Repartition ``rows`` across all cores if the table is a single file that would leave most of them idle.

    One task reads each row group. The shuffle is only worthwhile before expensive per-row work, such as JSON parsing.
    Rows with the same integer value of ``keep_together`` go to the same partition.
    """
    row_group_sizes = Folder(rows.sparkSession, data_dir).row_group_sizes(
        f"{name}.parquet"
    )
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        sum(row_group_sizes) // _MIN_ROWS_PER_TASK,
    )
    if num_partitions <= 2 * len(row_group_sizes):
        return rows
    return (
        rows.repartition(num_partitions)
        if keep_together is None
        else rows.repartitionById(num_partitions, keep_together)
    )
