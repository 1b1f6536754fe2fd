"""Forecast hourly event load from daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from spinledger.functions.times import HOUR_US, epoch_period
from spinledger.toolkit.scratch import materialize

WEEK_HOURS = 168


def forecast_last_week(events: DataFrame) -> DataFrame:
    """Backtest on the data's last 7 UTC dates: forecast from earlier hours and join the actuals.

    `naive_plays`, the count one week earlier, is the seasonal naive baseline. After the first
    aggregation, the data is only one row per calendar hour.
    """
    hour = col("hour")
    hourly = materialize(
        events.groupBy(
            epoch_period(unix_micros("arrived_at"), HOUR_US).alias("hour")
        ).agg(count("*").alias("plays"))
    )
    end_hour = F.max(hour - pmod(hour, lit(24)) + 24)
    week = hourly.agg(
        sequence(end_hour - WEEK_HOURS, end_hour - 1).alias("hours")
    ).select(explode("hours").alias("hour"))
    history = hourly.filter(hour < hourly.select(end_hour - WEEK_HOURS).scalar())
    naive_forecast = hourly.select(hour + WEEK_HOURS, "plays").toDF(
        "hour", "naive_plays"
    )
    return (
        forecast_hours(history, week)
        .join(hourly.withColumnRenamed("plays", "actual_plays"), "hour", "left")
        .join(naive_forecast, "hour", "left")
        .select(
            timestamp_micros(hour * HOUR_US).alias("hour_start"),
            "actual_plays",
            "naive_plays",
            "forecast_plays",
        )
        .fillna(0)
    )


def forecast_hours(history: DataFrame, week: DataFrame) -> DataFrame:
    """Compute `forecast_plays` for the 168 `hour` values in `week` from `(hour, plays)` history.

    The median for each hour of the week is robust to replayed histories and outages, but noisy. It
    is averaged with a smoothed estimate: the hour-of-day mean scaled by a day-of-week factor.
    Dates with no events are treated as missing data rather than as zero plays.
    """
    hour = col("hour")
    median_plays = col("typical")
    midnight = hour - pmod(hour, lit(24))
    hour_of_week = pmod(hour, lit(WEEK_HOURS)).alias("hour_of_week")
    medians = (
        history.select(midnight.alias("midnight"))
        .distinct()
        .select(explode(sequence("midnight", col("midnight") + 23)).alias("hour"))
        .join(history, "hour", "left")
        .groupBy(hour_of_week)
        .agg(median(coalesce("plays", lit(0))).alias("typical"))
    )
    day_level = avg(median_plays).over(Window.partitionBy(midnight))
    hour_level = avg(median_plays).over(Window.partitionBy(hour - midnight))
    day_factor = try_divide(day_level, avg(median_plays).over(Window.partitionBy()))
    smoothed = coalesce(hour_level * day_factor, hour_level, lit(0.0))
    return (
        week.select("hour", hour_of_week)
        .join(medians, "hour_of_week", "left")
        .select(
            "hour",
            ((coalesce(median_plays, smoothed) + smoothed) / 2).alias("forecast_plays"),
        )
    )
