"""Latency metrics and SLA checks for transactions reaching Bronze and Silver.

``bronze`` arguments are Bronze rows with their envelope columns and the typed column that the report needs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import payload
from tillwatch.functions.numbers import integer_divide, widen_integer
from tillwatch.functions.times import (
    EPOCH,
    MILLISECOND,
    intervals_since_epoch,
    hour_start,
    micros_between,
    timestamp_literal,
)
from tillwatch.operators.bronze import POSITION_COLUMNS, decode
from tillwatch.primitives.differences import PairDifferences
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.primitives.ordered import running, top_ranked
from tillwatch.primitives.percentiles import exact_percentiles
from tillwatch.sources.scratch import materialize, materialize_counted

# SLA targets: upper bounds on mean and p95 latency, and minimum throughput in messages per second.
MEAN_TARGET_MS = 500
P95_TARGET_MS = 2000
THROUGHPUT_TARGET = 70

PROGRESS_INTERVAL_ROWS = 100
LATEST_PAIRS_LIMIT = 1000
HISTOGRAM_BINS = 30

# Start and end timestamp columns for each pipeline stage.
STAGES = {
    "event_to_bronze": ("event_time", "bronze_ingestion_time"),
    "bronze_to_silver": ("bronze_ingestion_time", "silver_processed_time"),
    "end_to_end": ("event_time", "silver_processed_time"),
}

_REPORTS_PER_ARRAY = 10_000
_TAIL_FACTOR = 5


def sla_status(latency_ms: Column, target_ms: float = P95_TARGET_MS) -> Column:
    """Return PASSED if the latency is below the target, FAILED if it is not, or null if it is null."""
    return F.when(latency_ms < target_ms, "PASSED").when(
        latency_ms.isNotNull(), "FAILED"
    )


def to_epoch_millis(timestamp_col: str) -> Column:
    """Truncate a timestamp to epoch milliseconds, the precision used for write log comparisons."""
    return intervals_since_epoch(F.col(timestamp_col), MILLISECOND)


def compute_ingest_progress(bronze: DataFrame) -> DataFrame:
    """Compute the running mean event-to-ingestion latency after every 100 Bronze rows and after the last row."""
    order = ["ingestion_timestamp", *POSITION_COLUMNS]
    latencies = bronze.select(
        *order, payload.ingest_latency_micros(F.col("event_time")).alias("micros")
    )
    deduplicated = materialize(
        latencies.groupBy(*latencies.columns).agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    micros = widen_integer(F.col("micros"))
    totals = {
        "through": copies,
        "measured": F.when(micros.isNotNull(), copies),
        "total_micros": micros * copies,
    }
    progress = running(deduplicated, order=order, totals=totals)

    # Duplicate messages are numbered consecutively, so one deduplicated row may span any number of reporting points.
    total_count = deduplicated.agg(F.sum("copies")).scalar()
    running_count = F.col("through")
    first_report = integer_divide(running_count - copies, PROGRESS_INTERVAL_ROWS) + 1
    last_report = integer_divide(
        running_count
        + F.when(running_count == total_count, PROGRESS_INTERVAL_ROWS - 1).otherwise(0),
        PROGRESS_INTERVAL_ROWS,
    )
    report_ranges = progress.withColumns(
        {"first": first_report, "last": last_report}
    ).filter(F.col("first") <= F.col("last"))
    reports = report_ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(_REPORTS_PER_ARRAY)))
    ).withColumn(
        "report",
        F.explode(
            F.sequence(
                "first", F.least("last", F.col("first") + _REPORTS_PER_ARRAY - 1)
            )
        ),
    )
    consumed_count = F.least(F.col("report") * PROGRESS_INTERVAL_ROWS, running_count)
    remaining_copies = F.when(
        micros.isNotNull(), running_count - consumed_count
    ).otherwise(0)
    measured_count = F.col("measured") - remaining_copies
    total_micros = F.col("total_micros") - F.coalesce(
        micros * remaining_copies, F.lit(0)
    )
    return reports.select(
        consumed_count.alias("consumed"),
        "ingestion_timestamp",
        measured_count.alias("measured"),
        _mean_millis(total_micros, measured_count).alias("avg_latency_ms"),
    )


def ingest_statistics(messages: DataFrame) -> DataFrame:
    """Compute consumed and error counts, maximum offset and mean latency per topic partition and hour."""
    decoded = decode(messages, "timestamp").select(
        *POSITION_COLUMNS,
        hour_start(F.col("ingestion_timestamp")).alias("hour_start"),
        F.col("payload").isNotNull().alias("is_consumed"),
        widen_integer(payload.ingest_latency_micros(payload.event_time())).alias(
            "micros"
        ),
    )
    return decoded.groupBy("source_partition", "hour_start").agg(
        F.count_if("is_consumed").alias("consumed"),
        F.count_if(~F.col("is_consumed")).alias("errors"),
        F.max("source_offset").alias("max_offset"),
        _mean_millis(F.sum("micros"), F.count("micros")).alias("avg_latency_ms"),
    )


def compute_write_latencies(bronze: DataFrame, writes: DataFrame) -> PairDifferences:
    """Compute the latency in milliseconds from each Bronze row to each Silver write of the same transaction."""
    join_key = F.col("transaction_id").alias("key")
    return PairDifferences(
        starts=materialize(
            bronze.select(
                join_key, to_epoch_millis("ingestion_timestamp").alias("value")
            )
        ),
        ends=writes.select(
            join_key, to_epoch_millis("silver_processed_time").alias("value")
        ),
    )


def build_sla_report(
    latencies: PairDifferences, threshold_ms: float = P95_TARGET_MS
) -> DataFrame:
    """Build a single-row latency report with the mean, five-number summary, p95 and p95 SLA status."""
    return latencies.percentiles(
        {"q1_ms": 25, "median_ms": 50, "q3_ms": 75, "p95_ms": 95}
    ).select(
        F.lit(latencies.count).cast("bigint").alias("pair_count"),
        F.lit(latencies.mean).cast("double").alias("avg_ms"),
        F.lit(latencies.least).cast("bigint").alias("min_ms"),
        "*",
        F.lit(latencies.greatest).cast("bigint").alias("max_ms"),
        sla_status(F.col("p95_ms"), threshold_ms).alias("sla_status"),
    )


def get_latest_pairs(
    bronze: DataFrame, writes: DataFrame, limit: int = LATEST_PAIRS_LIMIT
) -> DataFrame:
    """Return the ``limit`` most recently ingested (Bronze row, Silver write) pairs with their latencies.

    Only the latest ``limit`` Bronze rows with a matching write, and the first ``limit`` writes of each, can
    appear in the result, so both sides are pruned before the join.
    """
    order = [
        F.desc("ingestion_timestamp"),
        F.asc("transaction_id"),
        F.asc("silver_processed_time"),
    ]
    latest_bronze = _get_latest_matched_rows(bronze, writes, order[:2], limit)
    write_rank = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy("silver_processed_time")
    )
    matched_writes = writes.join(
        F.broadcast(latest_bronze), "transaction_id", "left_semi"
    )
    first_writes = matched_writes.withColumn("nth", write_rank).filter(
        F.col("nth") <= limit
    )
    pairs = first_writes.join(F.broadcast(latest_bronze), "transaction_id").select(
        "transaction_id",
        "ingestion_timestamp",
        "silver_processed_time",
        (
            to_epoch_millis("silver_processed_time")
            - to_epoch_millis("ingestion_timestamp")
        ).alias("latency_ms"),
    )
    return top_ranked(pairs, order, limit, "recency_rank")


def summarize_by_stage(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean and exact p95 of positive latencies per ingestion date and stage."""
    keys = ["ingestion_date", "stage"]
    stage_durations = transactions.select(
        F.to_date("bronze_ingestion_time").alias("ingestion_date"),
        *(
            (micros_between(F.col(start), F.col(end)) / 1000).alias(stage)
            for stage, (start, end) in STAGES.items()
        ),
    )
    latencies = stage_durations.unpivot(
        "ingestion_date", list(STAGES), "stage", "ms"
    ).filter(F.col("ms") > 0)
    means = latencies.groupBy(*keys).agg(
        F.count("*").alias("measured"), F.avg("ms").alias("avg_ms")
    )
    report = means.join(
        exact_percentiles(latencies, "ms", {"p95_ms": 95}, keys=keys), keys
    )
    return report.withColumn("sla_status", sla_status(F.col("p95_ms")))


def build_delivery_report(
    bronze: DataFrame, silver: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Report publish-to-visibility latency and throughput for each layer against the SLA targets.

    ``bronze`` and ``silver`` must have ``published_at`` and ``stored_at``; ``receipts`` provides the Gold ``stored_at``
    for each Silver ``load``. Returns one row per layer and phase. Messages published before the first Gold commit
    include deployment startup time and belong to the ``start-up`` phase; all later messages belong to ``running``.
    """
    commits = materialize(
        receipts.groupBy("load").agg(F.max("stored_at").alias("stored_at"))
    )
    layers = {
        "bronze": bronze,
        "silver": silver,
        "gold": silver.drop("stored_at").join(commits, "load"),
    }
    published_ms = F.unix_millis("published_at")
    stored_ms = F.unix_millis("stored_at")
    phase = F.when(
        F.col("published") >= commits.agg(F.min(stored_ms)).first()[0], "running"
    ).otherwise("start-up")
    latencies = union_by_name(
        *(
            df.select(
                F.lit(name).alias("layer"),
                published_ms.alias("published"),
                (stored_ms - published_ms).alias("ms"),
            )
            for name, df in layers.items()
        )
    )
    latency_counts = materialize(
        latencies.dropna()
        .groupBy(*latencies.columns)
        .count()
        .withColumn("phase", phase)
    )

    keys = ["layer", "phase"]
    message_count = F.sum("count")
    elapsed_ms = F.max(F.col("published") + F.col("ms")) - F.min("published")
    totals = latency_counts.groupBy(*keys).agg(
        message_count.alias("messages"),
        F.try_divide(message_count * 1000, elapsed_ms).alias("messages_per_second"),
        (F.sum(F.col("ms").cast("double") * F.col("count")) / message_count).alias(
            "avg_ms"
        ),
    )
    p95_latencies = exact_percentiles(
        latency_counts, "ms", {"p95_ms": 95}, keys=keys, weight="count"
    )
    meets_throughput_target = F.col("messages_per_second") >= THROUGHPUT_TARGET
    return totals.join(p95_latencies, keys).withColumns(
        {
            "throughput_status": F.when(meets_throughput_target, "PASSED").otherwise(
                "FAILED"
            ),
            "avg_status": sla_status(F.col("avg_ms"), MEAN_TARGET_MS),
            "p95_status": sla_status(F.col("p95_ms"), P95_TARGET_MS),
        }
    )


def _get_latest_matched_rows(
    bronze: DataFrame, writes: DataFrame, order: list[Column], limit: int
) -> DataFrame:
    """Return the latest Bronze rows with a write. The topic's tail usually has enough; otherwise scan all rows."""
    ingestion_time = F.col("ingestion_timestamp")
    tail = (
        bronze.select(ingestion_time)
        .orderBy(ingestion_time.desc())
        .limit(_TAIL_FACTOR * limit)
    )
    tail_start = tail.agg(F.min(ingestion_time)).first()[0] or EPOCH
    for candidates in (
        bronze.filter(ingestion_time >= timestamp_literal(tail_start)),
        bronze,
    ):
        candidate_rows, row_count = materialize_counted(
            candidates.select("transaction_id", ingestion_time)
        )
        matched_writes = writes.join(
            broadcast_if_small(candidate_rows, row_count), "transaction_id", "left_semi"
        )
        written_ids = materialize(matched_writes.select("transaction_id").distinct())
        matched = candidate_rows.join(written_ids, "transaction_id", "left_semi")
        latest_bronze, match_count = materialize_counted(
            matched.orderBy(*order).limit(limit)
        )
        if match_count == limit:
            break
    return latest_bronze


def _mean_millis(total_micros: Column, count: Column) -> Column:
    return F.coalesce(
        F.try_divide(total_micros.cast("double"), count) / 1000, F.lit(0.0)
    )
