"""Daily booking forecasts per origin, so load monitoring can distinguish a low-volume day from a missing load."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.times import calendar_day
from parcelyard.scratch import materialize
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

LAST_WEEK_START = SNAPSHOT_DATE - timedelta(days=6)

# Weeks of history used to estimate the network's current level, and its trend and weekly seasonality.
LEVEL_WEEKS, TREND_WEEKS = 2, 8

# Weekly exponential decay applied to past bookings when computing a city's share.
SHARE_DECAY = 0.9


def forecast_week(
    daily: DataFrame,
    start: date,
    level_weeks: int = LEVEL_WEEKS,
    trend_weeks: int = TREND_WEEKS,
) -> DataFrame:
    """Return the ``forecast`` per ``origin`` and ``day`` for the week from ``start``, based on earlier ``bookings``.

    Most cities have too few bookings to model individually, so the forecast is top-down: the network total is
    forecast and then allocated by each city's historical share.
    """
    age = F.datediff(F.lit(start), "day")
    history = daily.filter(age > 0).withColumns(
        {"weeks_ago": F.ceil(age / 7), "weekday": F.pmod(-age, F.lit(7))}
    )
    weights = history.groupBy("origin").agg(
        F.sum(F.col("bookings") * F.pow(SHARE_DECAY, "weeks_ago")).alias("weight")
    )
    shares = weights.select(
        "origin",
        F.try_divide("weight", weights.agg(F.sum("weight")).scalar()).alias("share"),
    )
    days = shares.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))

    # The median minimizes expected absolute error, and for Poisson counts it is about mean + 1/3.
    median = F.floor(
        F.greatest(F.col("share") * F.col("volume"), F.lit(0.0)) + 1 / 3
    ).cast("double")
    return days.join(
        _forecast_network_volumes(history, level_weeks, trend_weeks), "weekday", "left"
    ).select(
        "origin",
        F.date_add(F.lit(start), "weekday").alias("day"),
        median.alias("forecast"),
    )


def booking_forecast(
    spark: SparkSession,
    warehouse: str,
    start: date = LAST_WEEK_START,
    level_weeks: int = LEVEL_WEEKS,
    trend_weeks: int = TREND_WEEKS,
) -> DataFrame:
    """Return one week of forecast and actual daily bookings for every origin city.

    The network's level comes from the last ``level_weeks``, its trend and seasonality from the last ``trend_weeks``.
    """
    parcels = read_table(spark, warehouse, "parcels").withColumn(
        "day", calendar_day("stt_booked_at")
    )
    bookings = deduplicate_parcels(parcels, "origin", "day").dropna()
    daily = materialize(
        bookings.groupBy("origin", "day").agg(F.count("*").alias("bookings")),
        "daily-bookings",
    )
    actual = daily.withColumnRenamed("bookings", "actual")
    forecast = forecast_week(daily, start, level_weeks, trend_weeks)
    return forecast.join(actual, ["origin", "day"], "left").fillna(0, ["actual"])


def _forecast_network_volumes(
    history: DataFrame, level_weeks: int, trend_weeks: int
) -> DataFrame:
    """Forecast each weekday's ``volume`` as its baseline volume times the linearly extrapolated network level.

    All estimates are medians derived from daily totals, so they are robust to outliers like sale days or missing loads.
    """
    weeks_ago = F.col("weeks_ago")
    level = F.col("level")
    window = Window.partitionBy("weekday")
    totals = (
        history.filter(weeks_ago <= trend_weeks)
        .groupBy("weekday", "weeks_ago")
        .agg(F.sum("bookings").alias("total"))
    )
    levels = totals.withColumn("usual", F.median("total").over(window)).withColumn(
        "level", F.expr("total / usual")
    )
    previous = F.lead(F.struct(level, weeks_ago)).over(window.orderBy(weeks_ago))
    levels = levels.withColumn(
        "rise", (level - previous["level"]) / (previous["weeks_ago"] - weeks_ago)
    )
    levels = materialize(levels, "network-levels")

    trend = F.coalesce(levels.agg(F.median("rise")).scalar(), F.lit(0.0))
    projected = levels.filter(weeks_ago <= level_weeks).select(
        (level + trend * weeks_ago).alias("level")
    )
    forecast_level = projected.agg(F.median("level")).scalar()
    return levels.select(
        "weekday", (F.col("usual") * forecast_level).alias("volume")
    ).distinct()
