"""Approximate store-wide statistics using mergeable sketches that stay small as row counts grow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.operators.gold import daily_changes
from fxstrata.schemas import PAIR

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def change_quantiles(silver: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily change quantiles per target, with a relative rank error of 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "rate_change_pct", list(_QUANTILES.values()), accuracy
    )
    return (
        daily_changes(silver)
        .groupBy("target_currency")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("estimates")
    )


def active_pairs(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct pairs and bases per month, per year and overall ('all').

    HyperLogLog sketches are built once per month and merged for longer periods. With 2 ** 14
    buckets the standard error is about 0.8%.
    """
    monthly_sketches = silver.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("silver_rows"),
        F.hll_sketch_agg(F.xxhash64(*PAIR), precision).alias("pairs"),
        F.hll_sketch_agg(F.xxhash64("base_currency"), precision).alias("bases"),
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("silver_rows").alias("silver_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("pairs"),
            F.hll_sketch_estimate(F.hll_union_agg("bases")).alias("bases"),
        )
    )
