"""Segment each pair's history into calm and turbulent volatility regimes.

Returns are assumed to be normal, with the pair's baseline standard deviation when calm and a
multiple of it when turbulent. The segmentation maximizes the likelihood, with a penalty for each
regime switch.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.dates import weekdays_between
from fxstrata.functions.series import (
    TRADING_DAYS_PER_YEAR,
    log_return,
    ordered_pair_window,
    lag_by_pair,
    pair_window,
)
from fxstrata.operators.anomalies import with_local_median
from fxstrata.schemas import PAIR, RATE_KEY

TURBULENCE_FACTOR = 3.0
SWITCH_PENALTY = 5.0
DEVALUATION_PCT = 10.0
DEVALUATION_STDDEVS = 6.0
MIN_PEG_ROWS = 20

# Jumps are measured against the volatility of the preceding LOOKBACK_ROWS, floored at MIN_STDDEV.
LOOKBACK_ROWS = 60
MIN_STDDEV = 1e-4

# Median and mean absolute deviation of a normal distribution, in standard deviations.
_MEDIAN_DEVIATION = 0.6745
_MEAN_DEVIATION = 0.7979


def volatility_regimes(silver: DataFrame) -> DataFrame:
    """Return one row per pair and regime segment.

    A pair's segments alternate between regimes and cover each of its rows exactly once.

    A devaluation is a large, persistent return that far exceeds the preceding returns, including
    zero returns; `devalued_currency` is the currency that depreciated. A peg break is a persistent
    change in a long-fixed rate. Both events are always classified as turbulent.
    """
    observation = F.struct(
        "date", "move", "daily_move", "devaluation", "broken_peg", "evidence"
    )
    histories = (
        _score_log_returns(silver)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_list(observation)).alias("rows"))
    )
    segment_id = (
        F.size(F.filter("turns", lambda change_point: change_point <= F.col("date")))
        + 1
    )
    shock = F.max_by("move", F.when(F.col("devaluation"), F.abs("move")))
    devalued_currency = F.when(shock > 0, F.col("target_currency")).when(
        shock < 0, F.col("base_currency")
    )
    segments = (
        histories.withColumn("turns", change_point_dates(F.col("rows")))
        .select(*PAIR, "turns", F.inline_outer("rows"))
        .groupBy(*PAIR, segment_id.alias("spell"))
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("observations"),
            F.sqrt(F.avg(F.pow("daily_move", 2)) * TRADING_DAYS_PER_YEAR).alias(
                "volatility"
            ),
            (F.expm1(F.sum("move")) * 100).alias("change_pct"),
            F.bool_or("devaluation").alias("devaluation"),
            devalued_currency.alias("devalued_currency"),
            F.bool_or("broken_peg").alias("broken_peg"),
        )
    )
    regime = F.when(F.col("spell") % 2 == 0, "turbulent").otherwise("calm")
    return segments.withColumn("spell", regime).withColumnRenamed("spell", "regime")


def _score_log_returns(silver: DataFrame) -> DataFrame:
    """Compute log returns (`move`), event flags and turbulence log-likelihood ratios (`evidence`)."""
    rate = F.col("exchange_rate")
    median = F.col("local_median")
    log_ret = F.col("move")
    # Replace outliers with the median: a misplaced decimal point is bad data, not a market move.
    cleaned_rate = F.when(rate.between(median / 2, median * 2), rate).otherwise(median)
    peg_window = ordered_pair_window().rowsBetween(-MIN_PEG_ROWS, -1)
    was_pegged = lag_by_pair(median, MIN_PEG_ROWS).isNotNull() & (
        F.min(median).over(peg_window) == F.max(median).over(peg_window)
    )
    returns = (
        with_local_median(silver, reach=2)
        .withColumn("repaired", cleaned_rate)
        .select(
            *RATE_KEY,
            log_return("repaired").alias("move"),
            log_return("local_median").alias("lasting_move"),
            lag_by_pair("date").alias("previous_date"),
            (was_pegged & (median != lag_by_pair(median))).alias("broken_peg"),
        )
    )

    elapsed_weekdays = weekdays_between(F.col("previous_date"), F.col("date")) + 1
    abs_return = F.abs("daily_move")
    baseline_stddev = (
        F.median(F.when(abs_return > 0, abs_return)).over(pair_window())
        / _MEDIAN_DEVIATION
    )
    z_score = F.col("spreads")
    trailing_stddev = (
        F.avg(abs_return).over(ordered_pair_window().rowsBetween(-LOOKBACK_ROWS, -1))
        / _MEAN_DEVIATION
    )
    is_devaluation = (
        (
            abs_return
            >= DEVALUATION_STDDEVS * F.greatest(trailing_stddev, F.lit(MIN_STDDEV))
        )
        & (F.abs(log_ret) >= math.log1p(DEVALUATION_PCT / 100))
        & (F.try_divide("lasting_move", log_ret) >= 0.5)
    )
    log_likelihood_ratio = z_score**2 / 2 * (1 - TURBULENCE_FACTOR**-2) - math.log(
        TURBULENCE_FACTOR
    )
    # A devaluation or peg break outweighs the penalty for switching into and out of a regime;
    # a single outlying return never does.
    evidence = (
        F.when(F.col("devaluation") | F.col("broken_peg"), 3 * SWITCH_PENALTY)
        .when(
            log_ret.isNotNull(),
            F.least(log_likelihood_ratio, F.lit(SWITCH_PENALTY - 1)),
        )
        .otherwise(0.0)
    )
    return (
        returns.withColumn("daily_move", log_ret / F.sqrt(elapsed_weekdays))
        .withColumn("spreads", F.zeroifnull(abs_return / baseline_stddev))
        .withColumn("devaluation", F.coalesce(is_devaluation, F.lit(False)))
        .withColumn("evidence", evidence)
    )


def change_point_dates(history: Column) -> Column:
    """Return the dates on which the regime switches, assuming the history starts calm.

    With two regimes, the optimal segmentation takes a single CUSUM pass. Evidence against the
    current regime accumulates, floored at zero. Once it exceeds the penalty for two switches,
    a change point is recorded at the date the accumulation began.
    """

    def make_state(cusum: Column, start_date: Column, change_points: Column) -> Column:
        return F.struct(
            cusum.alias("doubt"),
            start_date.alias("since"),
            change_points.alias("turns"),
        )

    def reset_state(change_points: Column) -> Column:
        return make_state(F.lit(0.0), F.lit(None).cast("date"), change_points)

    def update_state(acc: Column, row: Column) -> Column:
        is_calm = F.size(acc.turns) % 2 == 0
        cusum = acc.doubt + F.when(is_calm, row.evidence).otherwise(-row.evidence)
        start_date = F.coalesce(acc.since, row.date)
        return (
            F.when(
                cusum > 2 * SWITCH_PENALTY,
                reset_state(F.array_append(acc.turns, start_date)),
            )
            .when(cusum >= 0, make_state(cusum, start_date, acc.turns))
            .otherwise(reset_state(acc.turns))
        )

    def finalize(acc: Column) -> Column:
        with_final_switch = F.array_append(acc.turns, acc.since)
        return F.when(acc.doubt > SWITCH_PENALTY, with_final_switch).otherwise(
            acc.turns
        )

    return F.aggregate(
        history, reset_state(F.array().cast("array<date>")), update_state, finalize
    )
