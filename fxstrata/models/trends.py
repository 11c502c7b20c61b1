"""Fit a log-linear trend per pair, using partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.models.features import MIN_OBSERVATIONS
from fxstrata.schemas import PAIR


def fit_pair_trends(silver: DataFrame, min_rows: int = MIN_OBSERVATIONS) -> DataFrame:
    """Return each pair's daily log-rate slope, fitted rate on its latest date, and R-squared."""
    log_rate = F.log("exchange_rate")
    day = F.unix_date("date").cast("double")
    pair_stats = silver.groupBy(*PAIR).agg(
        F.count("*").alias("observations"),
        F.min("exchange_rate").alias("lowest"),
        F.max("exchange_rate").alias("highest"),
        F.avg(log_rate).alias("mean_level"),
        (F.max(day) - F.avg(day)).alias("days_past_mean"),
        F.regr_slope(log_rate, day).alias("slope"),
        F.regr_slope(day, log_rate).alias("reverse_slope"),
    )
    has_variance = F.col("lowest") < F.col("highest")
    slope = F.col("slope")
    trend_rate = F.exp(F.col("mean_level") + slope * F.col("days_past_mean"))
    return pair_stats.filter(F.col("observations") >= min_rows).select(
        *PAIR,
        "observations",
        F.when(has_variance, slope).otherwise(0.0).alias("daily_slope"),
        F.when(has_variance, trend_rate).otherwise(F.col("lowest")).alias("trend_rate"),
        F.when(has_variance, slope * F.col("reverse_slope")).alias("r_squared"),
    )
