"""Behavioral signals that compare each transaction with the user's earlier activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.numbers import widen_money
from tillwatch.functions.times import interval, micros_between
from tillwatch.primitives.ordered import running

VELOCITY_WINDOW = timedelta(hours=1)


def compute_behavior_signals(silver_df: DataFrame) -> DataFrame:
    """Compute time since the user's previous transaction, hourly velocity, and new-device and location-change flags."""
    transactions_df = silver_df.filter(all_not_null(["user_id", "event_time"]))

    # Compute the sliding window as a running total: add each row at its event time and subtract it an hour later.
    is_expiry = F.col("leaves")
    window_events_df = transactions_df.withColumn(
        "leaves", F.explode(F.lit([False, True]))
    ).select(
        "user_id",
        F.when(is_expiry, F.col("event_time") + interval(VELOCITY_WINDOW))
        .otherwise(F.col("event_time"))
        .alias("event_time"),
        "leaves",
        "row_id",
        F.when(is_expiry, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(~is_expiry, F.col("location")).alias("location"),
    )
    velocity_df = running(
        window_events_df,
        keys=["user_id"],
        order=["event_time", "leaves", "row_id"],
        totals={
            "count_last_hour": F.when(is_expiry, -1).otherwise(1),
            "amount_last_hour": widen_money(F.col("amount")),
        },
        previous={"previous": F.when(~is_expiry, F.struct("event_time", "location"))},
    ).filter(~is_expiry)

    first_device_uses = transactions_df.filter(F.col("device_id") != "").groupBy(
        "user_id", "device_id"
    )
    first_device_uses = first_device_uses.agg(
        F.min(F.struct("event_time", "row_id"))["row_id"].alias("row_id")
    )
    return velocity_df.join(
        first_device_uses.select("row_id", F.lit(True).alias("is_new_device")),
        "row_id",
        "left",
    ).select(
        "row_id",
        "user_id",
        "event_time",
        (micros_between(F.col("previous.event_time"), F.col("event_time")) / 1e6).alias(
            "seconds_since_previous"
        ),
        "count_last_hour",
        "amount_last_hour",
        F.col("is_new_device").isNotNull().alias("is_new_device"),
        F.coalesce(F.col("location") != F.col("previous.location"), F.lit(False)).alias(
            "location_changed"
        ),
    )
