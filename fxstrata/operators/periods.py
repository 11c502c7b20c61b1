"""Resample rates by calendar period: day, month, quarter and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.series import ordered_pair_window, percent_change, pair_window
from fxstrata.schemas import PAIR

PERIOD_TYPES = ("month", "quarter", "year")


def forward_fill_rates(silver: DataFrame) -> DataFrame:
    """Forward-fill each pair's rates to every calendar day between its first and last date."""
    days_to_next = F.datediff(F.lead("date").over(ordered_pair_window()), "date")
    day_offsets = F.sequence(F.lit(0), F.coalesce(F.col("days_in_force") - 1, F.lit(0)))
    return (
        silver.withColumn("days_in_force", days_to_next)
        .withColumn("age", F.explode(day_offsets))
        .select(
            F.date_add("date", "age").alias("date"),
            *PAIR,
            "exchange_rate",
            F.col("date").alias("rate_date"),
            (F.col("age") > 0).alias("carried"),
        )
    )


def monthly_ohlc(silver: DataFrame) -> DataFrame:
    """Compute monthly open, high, low and close per pair, with the change from the prior close."""
    previous_close = F.lag("close_rate").over(
        Window.partitionBy(*PAIR).orderBy("month_start")
    )
    change = percent_change(F.col("close_rate"), previous_close)
    return (
        _aggregate_by_month(silver)
        .drop("rate_sum")
        .withColumn("close_change_pct", change)
    )


def period_averages(silver: DataFrame) -> DataFrame:
    """Compute each pair's unweighted average and closing rate by month, quarter and year."""
    period_starts = F.map_from_arrays(
        F.lit(list(PERIOD_TYPES)),
        F.array(*(F.trunc("month_start", unit) for unit in PERIOD_TYPES)),
    )
    return (
        _aggregate_by_month(silver)
        .select("*", F.explode(period_starts).alias("period_type", "period_start"))
        .groupBy(*PAIR, "period_type", "period_start")
        .agg(
            F.sum("observations").alias("observations"),
            (F.sum("rate_sum") / F.sum("observations")).alias("average_rate"),
            F.max_by("close_rate", "month_start").alias("closing_rate"),
        )
    )


def trailing_returns(silver: DataFrame) -> DataFrame:
    """Compute week, month, year and year-to-date returns as of each pair's latest date."""
    latest_date = F.col("newest")
    start_dates = {
        "week_pct": F.date_sub(latest_date, 7),
        "month_pct": F.date_sub(latest_date, 30),
        "year_pct": F.date_sub(latest_date, 365),
        "ytd_pct": F.date_sub(F.trunc(latest_date, "year"), 1),
    }
    rate = F.max_by("exchange_rate", "date")
    returns = [
        percent_change(rate, _rate_as_of(day)).alias(name)
        for name, day in start_dates.items()
    ]
    return (
        silver.withColumn("newest", F.max("date").over(pair_window()))
        .groupBy(*PAIR)
        .agg(F.max("date").alias("date"), rate.alias("exchange_rate"), *returns)
        .select("date", *PAIR, "exchange_rate", *start_dates)
    )


def _rate_as_of(day: Column) -> Column:
    return F.max_by("exchange_rate", F.when(F.col("date") <= day, F.col("date")))


def _aggregate_by_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*PAIR, F.trunc("date", "month").alias("month_start")).agg(
        F.min_by("exchange_rate", "date").alias("open_rate"),
        F.max("exchange_rate").alias("high_rate"),
        F.min("exchange_rate").alias("low_rate"),
        F.max_by("exchange_rate", "date").alias("close_rate"),
        F.count("*").alias("observations"),
        F.sum("exchange_rate").alias("rate_sum"),
    )
