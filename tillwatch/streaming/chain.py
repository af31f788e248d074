"""Streaming pipeline from the topic to Gold. Each layer has its own checkpoint and can restart independently."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.masks import ANALYST_ROLE
from tillwatch.operators.gold import COMPLIANCE_VIEW, build_compliance_view
from tillwatch.operators.privacy import MASKED_VIEW, register_masked_view
from tillwatch.session import DEFAULTS, LISTING_THRESHOLD, overridden
from tillwatch.sources.compaction import compact_if_needed
from tillwatch.sources.layers import Layers
from tillwatch.streaming.bronze import BRONZE_INTERVAL, start_bronze_ingest
from tillwatch.streaming.gold import GOLD_INTERVAL, GoldTables, start_gold
from tillwatch.streaming.runner import count_committed_batches, await_termination
from tillwatch.streaming.silver import SILVER_INTERVAL, start_silver_load

logger = logging.getLogger(__name__)

# Default trigger interval for each layer, in pipeline order.
INTERVALS = {
    "bronze": BRONZE_INTERVAL,
    "silver": SILVER_INTERVAL,
    "gold": GOLD_INTERVAL,
}
LAYERS = tuple(INTERVALS)
VIEW_NAMES = (MASKED_VIEW, COMPLIANCE_VIEW)


@dataclass(frozen=True)
class StreamingPipeline:
    """The streaming queries that load ``messages`` into ``tables``. Only Bronze requires ``messages``.

    ``as_of`` sets the load timestamp and the reference time for location risk; both default to wall-clock time.
    """

    messages: DataFrame | None
    tables: Layers
    as_of: datetime | None = None
    spare_clean_rows: bool = False

    def catch_up(self, *layers: str) -> None:
        """Process each layer's backlog sequentially, in pipeline order."""
        for layer in sort_layers(*layers):
            await_termination(self._start(layer, None))
        self._tidy(*layers)

    def keep_running(self, intervals: Mapping[str, str]) -> None:
        """Run layers concurrently until one fails or all are stopped, logging row counts after each Gold batch."""
        with self.running(intervals) as queries:
            reported = 0

            def report_progress() -> None:
                nonlocal reported
                if (
                    "gold" in queries
                    and (committed := count_committed_batches(queries["gold"]))
                    > reported
                ):
                    reported = committed
                    log_row_counts(self.tables)

            await_termination(
                *queries.values(),
                each_second=report_progress,
                upkeep=lambda: self._tidy(*queries),
            )

    @contextmanager
    def running(
        self, intervals: Mapping[str, str]
    ) -> Iterator[dict[str, StreamingQuery]]:
        """Start each layer with its trigger interval and stop all queries on exit.

        Within the context, the recommended listing threshold applies unless the session sets its own. With Spark's
        default, every trigger would soon launch a job with one task per directory just to list new files.
        """
        spark, queries = self.tables.spark, {}
        threshold = spark.conf.get(LISTING_THRESHOLD, DEFAULTS[LISTING_THRESHOLD])
        with overridden(spark, {LISTING_THRESHOLD: threshold}), ExitStack() as cleanup:
            for layer in sort_layers(*intervals):
                queries[layer] = self._start(layer, intervals[layer])
                cleanup.callback(queries[layer].stop)
            yield queries

    def _start(self, layer: str, interval: str | None) -> StreamingQuery:
        tables = self.tables
        checkpoint = self.tables.checkpoint(layer)
        if layer == "bronze":
            return start_bronze_ingest(
                self.messages, tables.bronze, tables.dead_letters, checkpoint, interval
            )
        if layer == "silver":
            bronze_stream = tables.bronze.stream()
            spare_clean_rows = self.spare_clean_rows
            sinks = tables.silver, tables.quarantine
            return start_silver_load(
                bronze_stream,
                *sinks,
                checkpoint,
                interval,
                spare_clean_rows,
                self.as_of,
            )
        gold_tables = GoldTables(
            tables.gold_daily,
            tables.gold_hourly,
            tables.gold_locations,
            tables.gold_receipts,
        )
        return start_gold(
            tables.silver.changes(), gold_tables, checkpoint, interval, as_of=self.as_of
        )

    def _tidy(self, *layers: str) -> None:
        for layer in layers:
            for table, consumers in self.tables.appended_by(layer):
                compact_if_needed(table, consumers)


def sort_layers(*layers: str) -> list[str]:
    """Validate the layer names and return them in pipeline order."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}; choose from {LAYERS}")
    return [layer for layer in LAYERS if layer in layers]


def register_views(tables: Layers, role: str = ANALYST_ROLE) -> None:
    """Register the masked Silver view and the compliance view in the current session.

    Run ``REFRESH TABLE`` on a view, or call :func:`refresh_views`, to pick up data loaded later by any job.
    """
    register_masked_view(tables.silver.live(), role)
    register_compliance_view(tables.silver.live(), tables)


def register_compliance_view(silver_df: DataFrame, tables: Layers) -> DataFrame:
    """Register and return the compliance view over ``silver_df`` and the current daily and location tables."""
    view_df = build_compliance_view(
        silver_df, tables.gold_daily.live(), tables.gold_locations.live()
    )
    view_df.createOrReplaceTempView(COMPLIANCE_VIEW)
    return view_df


def refresh_views(spark: SparkSession) -> None:
    """Refresh the pipeline views that are registered in this session."""
    for view in filter(spark.catalog.tableExists, VIEW_NAMES):
        spark.catalog.refreshTable(view)


def log_row_counts(tables: Layers) -> None:
    """Refresh the views and log the row count of every table."""
    refresh_views(tables.spark)
    logger.info("Rows per table: %s", tables.row_counts())
