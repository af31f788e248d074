"""Streaming outlier alerts that score each transaction against only its user's previous 30 days.

User history is stored as statistical moments rather than raw rows: one entry per batch for the current day, rolled up
to one per day once the day is complete. Within a batch, the baseline is updated with running sums, so even a heavily
skewed user's rows are distributed across many tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import is_accepted
from tillwatch.operators.outliers import (
    BASE_COLUMNS,
    LOOKBACK_DAYS,
    exceeds_z_threshold,
    log_amount,
)
from tillwatch.primitives.joins import join_summaries, broadcast_if_small, union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.history import DatePartitionedLog
from tillwatch.streaming.runner import Batch, start_stream

MIN_HISTORY_ROWS = 10
INPUT_SCHEMA = """
    row_id bigint, transaction_id string, user_id string, amount decimal(15,2), bronze_ingestion_time timestamp_ntz"""
ALERT_SCHEMA = f"{INPUT_SCHEMA}, history_rows bigint, z_score double"

# Each entry summarizes a group of rows: the count, the mean and sum of squared deviations (scatter) of the
# log amounts, and the minimum, maximum and first amount.
_ENTRY_SCHEMA = """
    user_id string, day date, rows bigint, mean double, scatter double,
    least decimal(15,2), greatest decimal(15,2), first_amount decimal(15,2)"""
_MOMENTS = ("rows", "mean", "scatter", "least", "greatest")
_ORDER = ("bronze_ingestion_time", "row_id")
_USER_DAY = ("user_id", "day")


def start_outlier_alerts(
    transactions: DataFrame, alerts: AppendTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append an alert for each outlier amount. ``transactions`` must arrive in ingestion order."""
    batch_log = DatePartitionedLog(
        alerts.spark, f"{checkpoint}/history_per_batch", _ENTRY_SCHEMA, "day"
    )
    daily_log = DatePartitionedLog(
        alerts.spark, f"{checkpoint}/history_per_day", _ENTRY_SCHEMA, "day"
    )

    def process_batch(batch: Batch) -> None:
        if not (days := batch_log.append(_entries(batch.rows), batch.number)):
            return
        lookback = min(days) - timedelta(days=LOOKBACK_DAYS), min(days) - timedelta(
            days=1
        )
        if days_to_roll_up := set(batch_log.days_between(*lookback)) - set(
            daily_log.days_between(*lookback)
        ):
            daily_log.append(
                _aggregate_daily_moments(batch_log.read(days_to_roll_up)), batch.number
            )

        intraday_df = batch_log.read(days).withColumn(
            "is_own", F.col("batch") == batch.number
        )
        daily_df = daily_log.read(daily_log.days_between(*lookback)).withColumn(
            "is_own", F.lit(False)
        )
        current_df = intraday_df.filter("is_own")
        history_df = union_by_name(daily_df, intraday_df.filter(~F.col("is_own")))
        users_df = broadcast_if_small(current_df.select("user_id"), current_df.count())
        baselines_df = _compute_baselines(
            union_by_name(current_df, history_df.join(users_df, "user_id", "left_semi"))
        )
        enriched_df = join_summaries(
            batch.rows, baselines_df, _USER_DAY, size="batch_rows", spread_by="row_id"
        )
        with cached(baselines_df), cached(enriched_df):
            alerts.append(_detect_outliers(enriched_df), batch.name)

    valid_df = transactions.filter(
        is_accepted(F.col("amount")) & F.col("user_id").isNotNull()
    )
    stream = valid_df.select(
        *BASE_COLUMNS,
        "bronze_ingestion_time",
        F.col("bronze_ingestion_time").cast("date").alias("day"),
    )
    return start_stream(stream, process_batch, checkpoint, interval, fills=[alerts])


def _entries(df: DataFrame) -> DataFrame:
    return df.groupBy(*_USER_DAY).agg(
        F.count("*").alias("rows"),
        F.avg(log_amount()).alias("mean"),
        (F.var_pop(log_amount()) * F.count("*")).alias("scatter"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
        F.min_by("amount", F.struct(*_ORDER)).alias("first_amount"),
    )


def _entry_sums() -> dict[str, Column]:
    """Return the aggregate expressions that :func:`_pool_moments` needs to merge several entries into one."""
    return {
        "rows": F.sum("rows"),
        "total": F.sum(F.col("rows") * F.col("mean")),
        "scatter": F.sum("scatter"),
        "least": F.min("least"),
        "greatest": F.max("greatest"),
        "parts": F.collect_list(F.struct("rows", "mean")),
    }


def _pool_moments(sums_df: DataFrame) -> DataFrame:
    """Pool the means and add the within- and between-entry sums of squares; being non-negative, they cannot cancel."""

    def add_between_entry_term(acc: Column, entry: Column) -> Column:
        return acc + entry["rows"] * (entry["mean"] - F.col("mean")) ** 2

    with_mean_df = sums_df.withColumn("mean", F.col("total") / F.col("rows"))
    return with_mean_df.withColumn(
        "scatter", F.aggregate("parts", F.col("scatter"), add_between_entry_term)
    )


def _aggregate_daily_moments(entries_df: DataFrame) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in _entry_sums().items())
    return _pool_moments(
        entries_df.groupBy(*_USER_DAY).agg(
            *agg_exprs, F.min_by("first_amount", "batch").alias("first_amount")
        )
    )


def _compute_baselines(entries_df: DataFrame) -> DataFrame:
    """For each user and day in the batch, return the ``prior`` moments before its first row and a reference amount."""
    # Each day spans two sort key values: entries from earlier batches, then the current batch's entry.
    sort_key = 2 * F.unix_date("day") + F.col("is_own").cast("int")
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy(sort_key)
        .rangeBetween(-2 * LOOKBACK_DAYS - 1, -1)
    )
    window_exprs = {
        name: expr.over(lookback_window) for name, expr in _entry_sums().items()
    }
    priors_df = _pool_moments(
        entries_df.withColumns({"batch_rows": F.col("rows"), **window_exprs}).filter(
            "is_own"
        )
    )
    return priors_df.fillna(0, ["rows", "scatter"]).select(
        *_USER_DAY,
        "batch_rows",
        F.struct(*_MOMENTS).alias("prior"),
        F.coalesce("least", "first_amount").alias("known_amount"),
    )


def _detect_outliers(df: DataFrame) -> DataFrame:
    # Center on a value within the history's range to avoid catastrophic cancellation in the sums of squares.
    offset = log_amount() - F.coalesce("prior.mean", log_amount("known_amount"))
    intraday_totals = {
        "rows": F.lit(1),
        "offsets": offset,
        "squares": offset * offset,
        "other_amounts": (F.col("amount") != F.col("known_amount")).cast("int"),
    }
    cumulative_df = running(
        df, keys=_USER_DAY, order=_ORDER, totals=intraday_totals, inclusive=False
    )

    sample_size = F.col("prior.rows") + F.col("rows")
    mean_offset = F.try_divide("offsets", sample_size)
    sum_of_squares = (
        F.col("prior.scatter") + F.col("squares") - F.col("offsets") * mean_offset
    )
    z_score = F.try_divide(
        offset - mean_offset,
        F.sqrt(F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), sample_size - 1)),
    )
    has_variance = (F.col("other_amounts") > 0) | (
        F.col("prior.least") < F.col("prior.greatest")
    )
    scored_df = cumulative_df.filter(
        (sample_size >= MIN_HISTORY_ROWS) & has_variance
    ).withColumns({"history_rows": sample_size, "z_score": z_score})
    return scored_df.filter(exceeds_z_threshold(F.col("z_score")))
