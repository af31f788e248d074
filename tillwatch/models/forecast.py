"""Hourly volume forecasts: a per-location level times the daily and weekly seasonality shared by all locations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import HOUR, hour_start, interval, timestamp_literal
from tillwatch.sources.scratch import materialize

HORIZON_HOURS = 168
HALF_LIFE_DAYS = 7

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_NEGLIGIBLE_WEIGHT = 1e-6


def forecast_hourly_volume(
    silver_df: DataFrame, locations_df: DataFrame, start: datetime
) -> DataFrame:
    """Return expected and actual hourly volume per known location for the week beginning at ``start``.

    ``start`` must be on the hour. The forecast uses only rows whose event and ingestion times are both before it.
    Daily weights decay exponentially with a half-life of ``HALF_LIFE_DAYS``.
    """
    is_training = F.greatest("event_time", "bronze_ingestion_time") < timestamp_literal(
        start
    )
    hour_offset = F.call_function(
        "div",
        hour_start(F.col("event_time")) - timestamp_literal(start),
        interval(HOUR),
    )
    by_location_hour = (
        silver_df.withColumn("hour", hour_offset)
        .filter(F.col("hour") < HORIZON_HOURS)
        .groupBy("location", "hour")
    )
    day_offset = F.floor(F.col("hour") / _HOURS_PER_DAY)
    weight = 2 ** (day_offset / HALF_LIFE_DAYS)
    weighted_volume = F.col("learned")
    count_aggs = F.count("*").alias("actual_volume"), (
        F.count_if(is_training) * weight
    ).alias("learned")
    volumes_df = materialize(by_location_hour.agg(*count_aggs))

    def sum_by_season(time_index: Column, period: int) -> Column:
        return F.array(
            *(
                sum_or_zero(
                    F.when(F.pmod(time_index, period) == season, weighted_volume)
                )
                for season in range(period)
            )
        )

    # Rows misdated by years still contribute a negligible weight, but must not set the start of the history.
    first_day = F.coalesce(
        F.min(
            F.when((weighted_volume > 0) & (weight > _NEGLIGIBLE_WEIGHT), day_offset)
        ),
        F.lit(-1),
    )
    stats_df = volumes_df.agg(
        sum_by_season(F.col("hour"), _HOURS_PER_DAY),
        sum_by_season(day_offset, _DAYS_PER_WEEK),
        first_day,
    )
    hour_shares, day_factors, total_weight = _estimate_seasonality(*stats_df.first())
    levels_df = volumes_df.groupBy("location").agg(
        (F.sum(weighted_volume) / total_weight).alias("level")
    )
    seasonality = (
        F.lit(hour_shares)[F.col("hour") % _HOURS_PER_DAY]
        * F.lit(day_factors)[day_offset % _DAYS_PER_WEEK]
    )
    grid_df = locations_df.select(
        "location",
        F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS - 1))).alias("hour"),
    )
    return (
        grid_df.join(levels_df, "location", "left")
        .join(volumes_df, ["location", "hour"], "left")
        .select(
            "location",
            (timestamp_literal(start) + interval(HOUR) * F.col("hour")).alias(
                "hour_start"
            ),
            F.coalesce("actual_volume", F.lit(0)).alias("actual_volume"),
            F.coalesce(F.col("level") * seasonality, F.lit(0.0)).alias(
                "expected_volume"
            ),
        )
    )


def _estimate_seasonality(
    hourly_volumes: list[float], weekday_volumes: list[float], first_day: int
) -> tuple[list[float], list[float], float]:
    """Return the hour-of-day shares, day-of-week factors and total day weight, estimated from weighted volumes."""
    hour_shares = [
        (volume + 1) / (sum(hourly_volumes) + _HOURS_PER_DAY)
        for volume in hourly_volumes
    ]
    weights = [0.0] * _DAYS_PER_WEEK
    for day_offset in range(first_day, 0):
        weights[day_offset % _DAYS_PER_WEEK] += 2 ** (day_offset / HALF_LIFE_DAYS)
    daily_mean = sum(weekday_volumes) / sum(weights)
    day_factors = [
        volume / weight / daily_mean if weight * daily_mean else 1.0
        for volume, weight in zip(weekday_volumes, weights)
    ]
    return hour_shares, day_factors, sum(weights)
