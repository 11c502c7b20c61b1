"""Market indicators: risk, momentum and strength."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.series import (
    TRADING_DAYS_PER_YEAR,
    log_return,
    ordered_pair_window,
    cumulative_pair_window,
    lag_by_pair,
    pair_window,
)
from fxstrata.operators.gold import daily_changes, target_attributes, with_metrics
from fxstrata.operators.ordering import repartition_for_window
from fxstrata.schemas import PAIR, RATE_KEY

# EWMA scale factors grow exponentially with the row number, so they reset after this many rows.
_SMOOTHING_BLOCK_ROWS = 128


def rolling_volatility(silver: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualized standard deviation of log returns over each full rolling window."""
    window = ordered_pair_window().rowsBetween(1 - window_size, 0)
    volatility = F.stddev_samp("log_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return (
        repartition_for_window(silver, PAIR)
        .withColumns(
            {
                "log_return": log_return(),
                "row": F.row_number().over(ordered_pair_window()),
            }
        )
        .withColumn("volatility", volatility)
        .filter(F.col("row") > window_size)
        .select(*RATE_KEY, "log_return", "volatility")
    )


def smoothed_rate_and_risk(
    silver: DataFrame, rate_weight: float = 0.25, variance_weight: float = 0.06
) -> DataFrame:
    """Compute the exponentially weighted rate and volatility over each pair's full history."""
    numbered = repartition_for_window(silver, PAIR).withColumns(
        {
            "row": F.row_number().over(ordered_pair_window()) - 1,
            "unit": F.first("exchange_rate").over(cumulative_pair_window()),
            "squared": F.pow(log_return(), 2),
        }
    )
    blocks = numbered.withColumn(
        "block", F.col("row") - F.col("row") % _SMOOTHING_BLOCK_ROWS
    )
    # Normalize by the first rate so the scaled sums stay in range for rates of any magnitude.
    normalized = blocks.withColumn("relative", F.col("exchange_rate") / F.col("unit"))
    smoothed = _with_ewma(normalized, "relative", "level", rate_weight, first_row=0)
    return _with_ewma(
        smoothed, "squared", "variance", variance_weight, first_row=1
    ).select(
        *RATE_KEY,
        "exchange_rate",
        (F.col("level") * F.col("unit")).alias("smoothed_rate"),
        F.sqrt("variance").alias("smoothed_volatility"),
    )


def _with_ewma(
    df: DataFrame, input_col: str, output_col: str, weight: float, first_row: int
) -> DataFrame:
    """Add the EWMA s = weight * value + (1 - weight) * previous s, seeded with the first value.

    Within a block of rows, the recurrence is a running sum of values scaled by the inverse decay.
    The final values of earlier blocks are then added in, so no history is truncated. Both windows
    use the same row order, which lets any number of EWMAs share one sort.
    """
    if not 0 < weight <= 0.9:
        raise ValueError("a smoothing weight must be above 0 and at most 0.9")
    decay = 1 - weight
    offset = F.col("row") % _SMOOTHING_BLOCK_ROWS
    block_window = Window.partitionBy(*PAIR, "block").orderBy("date")
    term = F.col(input_col) * F.when(F.col("row") == first_row, 1.0).otherwise(weight)
    running_sum = F.sum(term / F.pow(decay, offset)).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_block_ends = F.collect_list(
        F.when(offset == _SMOOTHING_BLOCK_ROWS - 1, F.col("local"))
    ).over(
        pair_window()
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_seed = F.aggregate(
        "closes", F.lit(0.0), lambda acc, x: acc * decay**_SMOOTHING_BLOCK_ROWS + x
    )
    return (
        df.withColumn("local", running_sum * F.pow(decay, offset))
        .withColumn("closes", prior_block_ends)
        .withColumn(output_col, F.col("local") + block_seed * F.pow(decay, offset + 1))
        .drop("local", "closes")
    )


def top_movers(silver: DataFrame, currencies: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` largest gains and `count` largest losses per date across all pairs."""
    change = F.col("rate_change_pct")
    rank_window = Window.partitionBy("date", "direction").orderBy(
        F.abs(change).desc(), *PAIR
    )
    rank_cols = ["date", "direction", "mover_rank"]
    return (
        daily_changes(silver)
        .filter(change != 0)
        .withColumn("direction", _direction_label(change > 0))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= count)
        .join(target_attributes(currencies), "target_currency", "left")
        .select(*rank_cols, *PAIR, "target_currency_name", "exchange_rate", change)
    )


def average_crossovers(silver: DataFrame) -> DataFrame:
    """Find dates on which a rate crosses its moving average, ignoring rows where they are equal."""
    rate = F.col("exchange_rate")
    average = F.col("seven_day_avg")
    return (
        with_metrics(silver)
        .filter(rate != average)
        .withColumn("direction", _direction_label(rate > average))
        .withColumns(
            {
                "earlier_side": lag_by_pair("direction"),
                "previous_date": lag_by_pair("date"),
            }
        )
        .filter(F.col("direction") != F.col("earlier_side"))
        .select(*RATE_KEY, rate, average, "direction", "previous_date")
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown with its peak, trough and recovery dates."""
    rate, date = F.col("exchange_rate"), F.col("date")
    # As the second struct field, this makes `max` break ties in favor of the earliest date.
    tiebreaker = (-F.unix_date(date)).alias("earliness")
    peak = F.max(F.struct(rate.alias("rate"), tiebreaker, date)).over(
        cumulative_pair_window()
    )
    drawdown = (F.col("peak.rate") - rate) / F.col("peak.rate") * 100.0
    trough = F.max(F.struct(drawdown.alias("fall"), tiebreaker, date, "peak")).over(
        pair_window()
    )
    has_drawdown = F.col("worst.fall") > 0
    is_recovered = (
        has_drawdown & (date > F.col("worst.date")) & (rate >= F.col("worst.peak.rate"))
    )
    return (
        repartition_for_window(silver, PAIR)
        .withColumn("peak", peak)
        .withColumn("worst", trough)
        .groupBy(*PAIR)
        .agg(
            F.max("worst.fall").alias("max_drawdown_pct"),
            F.min(F.when(has_drawdown, F.col("worst.peak.date"))).alias("peak_date"),
            F.min(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
            F.min(F.when(is_recovered, date)).alias("recovery_date"),
        )
    )


def strength_index(snapshots: DataFrame) -> DataFrame:
    """Chain the geometric mean of each base's rate changes into an index starting at 100."""
    window = Window.partitionBy("base_currency").orderBy("date")
    log_returns = F.map_zip_with(
        "before", "rates", lambda _, old, new: F.log(new) - F.log(old)
    )
    mean_return = F.try_divide(
        F.aggregate("moves", F.lit(0.0), lambda acc, x: acc + x), F.array_size("moves")
    )
    cumulative_return = F.sum(mean_return).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        snapshots.withColumn("before", F.lag("rates").over(window))
        .withColumn("moves", F.array_compact(F.map_values(log_returns)))
        .select(
            "base_currency",
            "date",
            F.zeroifnull(F.array_size("moves")).alias("common_targets"),
            (F.exp(F.zeroifnull(cumulative_return)) * 100.0).alias("strength_index"),
        )
    )


def _direction_label(is_up: Column) -> Column:
    return F.when(is_up, "up").otherwise("down")
