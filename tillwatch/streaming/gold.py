"""Incremental Gold updates from the Silver change feed, in a single stream that reads each change once.

A change is a scored transaction with a ``sign``: 1 inserts it, -1 retracts it, and 0 only advances the reference time.
The job never rescans Silver and has no watermark, because late rows must always be counted.
"""

import time
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import is_accepted
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import gold, silver
from tillwatch.primitives.joins import union_by_name
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import SnapshotTable
from tillwatch.streaming.history import DatePartitionedLog, RunningTotals
from tillwatch.streaming.runner import Batch, start_stream

GOLD_INTERVAL = "5 minutes"
RECEIPT_SCHEMA = "loads array<string>, epoch_seconds double"

_FACT_COLUMNS = (
    "sign",
    "event_time",
    "event_date",
    "location",
    "amount",
    "is_fraud",
    "risk_score",
)
_TOTALS_SCHEMA = (
    "total_transactions bigint, fraud_transactions bigint, total_amount decimal(38,2)"
)


@dataclass(frozen=True)
class GoldTables:
    """The Gold tables a stream maintains. ``receipts`` records when each Silver load was applied to them."""

    daily: SnapshotTable | None = None
    hourly: SnapshotTable | None = None
    locations: SnapshotTable | None = None
    receipts: Folder | None = None


def change_feed(transactions: DataFrame) -> DataFrame:
    """Convert typed transactions to change records. Rows that Silver rejects get sign 0."""
    sign = F.when(is_accepted(F.col("amount")), 1).otherwise(0)
    lineage_columns = {
        "load": F.lit(None).cast("string"),
        "loaded_at": F.col("silver_processed_time"),
    }
    return silver.score(transactions).withColumns({"sign": sign, **lineage_columns})


def start_gold(
    changes_df: DataFrame,
    tables: GoldTables,
    checkpoint: str,
    interval: str | None = GOLD_INTERVAL,
    *,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Upsert the days and hours affected by each batch and maintain a seven-day sliding window per location.

    The window's reference time is ``as_of`` if given, otherwise the latest ``silver_processed_time`` read.

    Distinct user counts are not additive, so a stateful aggregation also emits the current row count for each
    user and date in the batch. The distinct count changes when that row count moves from or to zero.
    """
    stream = changes_df.select(
        *_FACT_COLUMNS,
        "hour_of_day",
        "user_id",
        "silver_processed_time",
        "load",
        "loaded_at",
    )
    daily_hourly = _DailyHourlyAggregator(stream, tables, checkpoint)
    sliding_week = _SlidingWeekAggregator(stream, tables.locations, checkpoint)
    if tables.daily:
        by_user_day = stream.filter(
            _is_dated_change() & F.col("user_id").isNotNull()
        ).groupBy("event_date", "user_id")
        stream = union_by_name(
            stream, by_user_day.agg(F.sum("sign").alias("user_rows"))
        )
    # Both sets are safe to collect: dates have low cardinality, and loads are bounded by the batch's file count.
    stat_exprs = {
        "dates": F.collect_set(F.when(_is_dated_change(), F.col("event_date"))),
        "loads": F.collect_set(F.when(F.col("sign") > 0, F.col("load"))),
        "clock": F.max("silver_processed_time"),
    }

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows, **stat_exprs) as stats:
            batch = batch.packed(stats["size"])
            updates = (
                [partial(daily_hourly.update, batch, stats["dates"])]
                if stats["dates"]
                else []
            )
            if tables.locations and stats["clock"]:
                updates.append(
                    partial(sliding_week.update, batch, as_of or stats["clock"])
                )
            run_concurrently(batch.rows.sparkSession, *updates)
        if tables.receipts and not (tables.receipts / f"{batch.name}.json").exists():
            tables.receipts.write_json(
                f"{batch.name}.json",
                {"loads": stats["loads"], "epoch_seconds": time.time()},
            )

    return start_stream(stream, process_batch, checkpoint, interval, large_state=True)


class _DailyHourlyAggregator:
    """Maintains the daily and hourly tables from running totals per (date, hour) and per (date, location)."""

    def __init__(self, changes_df: DataFrame, tables: GoldTables, checkpoint: str):
        self._tables = tables
        self._totals = RunningTotals(
            changes_df.sparkSession,
            f"{checkpoint}/calendar",
            keys="summary_date date, hour_of_day int, location string",
            sums=f"""{_TOTALS_SCHEMA}, fraud_amount decimal(38,2), risk_points bigint, tally bigint,
                unique_users_affected bigint""",
            maxima="updated_at timestamp_ntz",
            date_column="summary_date",
        )

    def update(self, batch: Batch, dates: list[date]) -> None:
        daily = self._tables.daily
        hourly = self._tables.hourly
        if not (daily or hourly):
            return
        partials_df = gold.compute_daily_partials(
            batch.rows.filter(_is_dated_change()), updated_at=F.max("loaded_at")
        )
        partials_df = partials_df.withColumn("unique_users_affected", F.lit(0))
        totals_df = self._totals.add(
            (
                union_by_name(partials_df, _user_changes(batch.rows))
                if daily
                else partials_df
            ),
            batch.number,
            dates,
        )

        def upsert_daily() -> None:
            daily_df = gold.daily_from_partials(
                totals_df, updated_at=F.max("updated_at")
            )
            daily.upsert(daily_df, ["summary_date"], keep=_has_rows())

        def upsert_hourly() -> None:
            hourly.upsert(
                gold.hourly_from_partials(totals_df), ["hour_start"], keep=_has_rows()
            )

        upserts = (
            upsert
            for upsert, table in ((upsert_daily, daily), (upsert_hourly, hourly))
            if table
        )
        run_concurrently(totals_df.sparkSession, *upserts)


class _SlidingWeekAggregator:
    """Maintains per-location metrics over a seven-day window that only moves forward, dropping inactive locations.

    Each batch adds its own rows to the totals and retracts the stored rows that have just expired from the window.
    """

    def __init__(
        self, changes_df: DataFrame, table: SnapshotTable | None, checkpoint: str
    ):
        spark = changes_df.sparkSession
        self._table = table
        self._window = DatePartitionedLog(
            spark,
            f"{checkpoint}/window",
            changes_df.select(*_FACT_COLUMNS).schema,
            "event_date",
        )
        self._totals = RunningTotals(
            spark,
            f"{checkpoint}/locations",
            keys="location string",
            sums=_TOTALS_SCHEMA,
        )

    def update(self, batch: Batch, as_of: datetime) -> None:
        prev_as_of = datetime.fromisoformat(
            self._totals.notes(batch.number).get("clock", as_of.isoformat())
        )
        as_of = max(as_of, prev_as_of)
        prev_start = prev_as_of - gold.RISK_WINDOW
        start = as_of - gold.RISK_WINDOW
        incoming_df = batch.rows.filter(
            (F.col("sign") != 0) & (F.col("event_time") >= timestamp_literal(start))
        ).select(*_FACT_COLUMNS)
        self._window.retire_before(prev_start.date())
        changes_df = (
            union_by_name(incoming_df, self._leaving(prev_start, start, batch))
            if start > prev_start
            else incoming_df
        )

        def update_location_risk() -> None:
            totals_df = self._totals.add(
                gold.with_measures(changes_df), batch.number, clock=as_of.isoformat()
            )
            risk_df = gold.with_location_risk(totals_df.filter(_has_rows()))
            self._table.replace(
                risk_df.withColumn("last_updated", timestamp_literal(as_of))
            )

        run_concurrently(
            changes_df.sparkSession,
            update_location_risk,
            lambda: self._window.append(incoming_df, batch.number),
        )

    def _leaving(
        self, prev_start: datetime, start: datetime, batch: Batch
    ) -> DataFrame:
        stored_df = self._window.read(
            self._window.days_between(prev_start.date(), start.date())
        )
        expired_df = silver.filter_since(stored_df, prev_start).filter(
            F.col("event_time") < timestamp_literal(start)
        )
        return expired_df.filter(F.col("batch") < batch.number).withColumn(
            "sign", -F.col("sign")
        )


def _user_changes(batch_df: DataFrame) -> DataFrame:
    """Return distinct user count deltas: 1 for each user the batch adds to a date, -1 for each it removes."""
    by_user_day = batch_df.groupBy(F.col("event_date").alias("summary_date"), "user_id")
    current_count = F.max("user_rows")
    prev_count = F.max("user_rows") - F.sum("sign")
    delta = ((current_count > 0).cast("int") - (prev_count > 0).cast("int")).alias(
        "unique_users_affected"
    )
    return by_user_day.agg(delta).filter(F.col("unique_users_affected") != 0)


def _is_dated_change() -> Column:
    return (F.col("sign") != 0) & F.col("event_time").isNotNull()


def _has_rows() -> Column:
    return F.col("total_transactions") > 0
