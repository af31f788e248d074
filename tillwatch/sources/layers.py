"""Schemas and storage locations of the Bronze, Silver and Gold tables under a common base directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.compaction import StreamConsumer
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import (
    BATCH_LOAD,
    MERGED,
    AppendTable,
    SnapshotTable,
    all_files,
    batch_part,
)

_ENVELOPE = (
    "source_partition int, source_offset bigint, ingestion_timestamp timestamp_ntz"
)
_METRIC_COLUMNS = "total_transactions bigint, fraud_transactions bigint, fraud_rate decimal(5,2), total_amount decimal(38,2)"

BRONZE_SCHEMA = f"""
    {_ENVELOPE}, raw_payload string, transaction_id string, event_time timestamp_ntz, amount decimal(15,2),
    data_quality_flags map<string, string>, processing_stage string, published_at timestamp, ingestion_date date"""
DEAD_LETTER_SCHEMA = f"{_ENVELOPE}, message_key string, message string, reason string, ingestion_date date"
QUARANTINE_SCHEMA = (
    f"{_ENVELOPE}, transaction_id string, reason string, raw_payload string"
)
REDRIVE_SCHEMA = """
    source_partition int, source_offset bigint, transaction_id string, event_time timestamp_ntz,
    amount decimal(15,2), outcome string"""
SILVER_SCHEMA = f"""
    {SCHEMAS["card_transactions"]}, is_fraud boolean, fraud_reason string, risk_score decimal(5,2),
    location_risk_level string, hour_of_day int, day_of_week int, data_quality_score decimal(5,2),
    source_partition int, source_offset bigint, event_date date,
    published_at timestamp, load string, loaded_at timestamp_ntz"""
DAILY_SCHEMA = f"""
    summary_date date, {_METRIC_COLUMNS}, fraud_amount decimal(38,2), avg_risk_score decimal(5,2),
    top_fraud_location string, top_fraud_hour int, unique_users_affected bigint, updated_at timestamp_ntz"""
HOURLY_SCHEMA = f"hour_start timestamp_ntz, hour_end timestamp_ntz, {_METRIC_COLUMNS}"
LOCATION_SCHEMA = (
    f"location string, {_METRIC_COLUMNS}, risk_level string, last_updated timestamp_ntz"
)


class SilverTable:
    """The Silver table shared by batch and streaming jobs, stored as an append-only change feed.

    An inserted row has ``sign`` 1, its load ID in ``load``, and the load timestamp in ``loaded_at``. Retracting a
    row appends a copy with ``sign`` -1 to the retractions table. Existing files are never rewritten.

    Late and misdated rows spread every batch over dozens of dates. The table is therefore partitioned by month, to
    limit the partition count, and clustered by date, so that scans can skip files using their statistics.
    """

    _HISTORY = "history"

    def __init__(self, spark: SparkSession, path: str):
        layout = (
            f"{SILVER_SCHEMA}, sign int, event_month date",
            "event_month",
            "event_date",
        )
        self.additions = AppendTable(spark, path, *layout)
        self.retractions = AppendTable(spark, f"{path}/_retractions", *layout)

    def add(self, scored_df: DataFrame, load_id: str, loaded_at: Column) -> int:
        """Append scored rows and return the number added. Idempotent per ``load_id``."""
        # Views need these directories, and their readers may lack permission to create them.
        for folder in (self.retractions.folder, self.additions.folder / MERGED):
            folder.create()
        return self.additions.append(
            _as_changes(scored_df.withColumn("load", F.lit(load_id)), 1, loaded_at),
            load_id,
        )

    def retract(self, existing_df: DataFrame, load_id: str, loaded_at: Column) -> int:
        """Retract rows obtained from :meth:`read` and return the number retracted. Idempotent per ``load_id``."""
        return self.retractions.append(_as_changes(existing_df, -1, loaded_at), load_id)

    def rebuild(self, history_df: DataFrame, loaded_at: Column) -> None:
        """Replace the table's history with scored ``history_df``. Only changes are written, so reruns write nothing."""
        load_id = batch_part(self._HISTORY)
        if not self.additions.is_empty():
            fingerprint = F.struct(
                "row_id",
                F.xxhash64(F.to_json(F.struct(*history_df.columns))).alias("hash"),
            ).alias("known")
            incoming_hashes_df, existing_hashes_df = (
                materialize(df.select(fingerprint)) for df in (history_df, self.read())
            )
            previous_df = self.read().filter(
                F.col("load").startswith(BATCH_LOAD + self._HISTORY)
            )
            self.retract(
                previous_df.join(
                    incoming_hashes_df, fingerprint == F.col("known"), "left_anti"
                ),
                load_id,
                loaded_at,
            )
            history_df = history_df.join(
                existing_hashes_df, fingerprint == F.col("known"), "left_anti"
            )
        self.add(history_df, load_id, loaded_at)

    def read(self, *, stamped: bool = False) -> DataFrame:
        """Return the current rows, excluding retracted ones."""
        return _subtract_retractions(
            self.additions.read(stamped=stamped), self.retractions.read()
        )

    def live(self) -> DataFrame:
        """The current rows, for a view that ``REFRESH TABLE`` brings up to date."""
        return _subtract_retractions(
            self.additions.live(),
            all_files(self.retractions.folder, self.retractions.schema),
        )

    def read_as(self, table_name: str) -> DataFrame:
        """Return the current rows, projected to the columns of the given input table."""
        return self.read().select(StructType.fromDDL(SCHEMAS[table_name]).names)

    def changes(self) -> DataFrame:
        """Stream the change feed of signed additions and retractions."""
        return union_by_name(self.additions.stream(), self.retractions.stream())

    def batch_loaded_ids(self) -> DataFrame:
        """Stream the transaction IDs added by batch jobs, without rate limiting."""
        return (
            self.additions.stream(f"{BATCH_LOAD}*", in_steps=False)
            .select("transaction_id")
            .dropna()
        )


class Layers:
    """The tables of one deployment."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base = str(base_path)
        self.bronze = AppendTable(
            spark, self.path("bronze"), BRONZE_SCHEMA, "ingestion_date"
        )
        self.dead_letters = AppendTable(
            spark, self.path("dead_letters"), DEAD_LETTER_SCHEMA, "ingestion_date"
        )
        self.silver = SilverTable(spark, self.path("silver"))
        self.quarantine = AppendTable(spark, self.path("quarantine"), QUARANTINE_SCHEMA)
        self.redrive_outcomes = SnapshotTable(
            spark, self.path("redrive_outcomes"), REDRIVE_SCHEMA
        )
        self.gold_daily = SnapshotTable(spark, self.path("gold_daily"), DAILY_SCHEMA)
        self.gold_hourly = SnapshotTable(spark, self.path("gold_hourly"), HOURLY_SCHEMA)
        self.gold_locations = SnapshotTable(
            spark, self.path("gold_locations"), LOCATION_SCHEMA
        )
        self.gold_receipts = Folder(spark, self.path("gold_receipts"))

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.base}/{table_name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return self.path(f"checkpoints/{job_name}")

    def appended_by(self, layer: str) -> list[tuple[AppendTable, list[StreamConsumer]]]:
        """Return the tables that a layer's micro-batches append to, each with its stream consumers."""
        silver = self.checkpoint("silver")
        gold = self.checkpoint("gold")
        return {
            "bronze": [
                (self.bronze, [StreamConsumer(silver)]),
                (self.dead_letters, []),
            ],
            "silver": [
                (
                    self.silver.additions,
                    [StreamConsumer(gold), StreamConsumer(silver, BATCH_LOAD)],
                ),
                (self.quarantine, []),
            ],
            "gold": [],
        }[layer]

    def topic_messages(self) -> DataFrame:
        """Return all consumed messages, valid or corrupt. Only corrupt messages retain their key."""
        messages_df = union_by_name(
            self.bronze.read().withColumnRenamed("raw_payload", "message"),
            self.dead_letters.read(),
        )
        return messages_df.select(StructType.fromDDL(SCHEMAS["topic_messages"]).names)

    def still_quarantined(self) -> DataFrame:
        """Return the quarantined rows that no redrive has resolved, with their rejection reasons."""
        resolved_df = self.redrive_outcomes.read().filter(
            F.col("outcome") != "STILL_INVALID"
        )
        return self.quarantine.read().join(
            resolved_df, ["source_partition", "source_offset"], "left_anti"
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table, computed in a single Spark job."""
        names = (
            "bronze",
            "dead_letters",
            "silver",
            "gold_daily",
            "gold_hourly",
            "gold_locations",
        )
        tables = {name: getattr(self, name).read() for name in names} | {
            "quarantine": self.still_quarantined()
        }
        combined_df = union_by_name(
            *(df.select(F.lit(name).alias("table")) for name, df in tables.items())
        )
        return dict.fromkeys(tables, 0) | dict(
            combined_df.groupBy("table").count().collect()
        )


def _as_changes(df: DataFrame, sign: int, loaded_at: Column) -> DataFrame:
    return df.withColumns(
        {
            "sign": F.lit(sign),
            "loaded_at": loaded_at,
            "event_month": F.trunc("event_date", "month"),
        }
    )


def _subtract_retractions(
    additions_df: DataFrame, retractions_df: DataFrame
) -> DataFrame:
    """Remove retracted rows with an anti join.

    Retractions are stored separately, so their size is known and Spark can usually broadcast or eliminate the join.
    """
    join_key = F.struct("load", "row_id", "transaction_id")
    return additions_df.join(
        retractions_df.select(join_key.alias("gone")),
        join_key == F.col("gone"),
        "left_anti",
    ).drop("sign")
