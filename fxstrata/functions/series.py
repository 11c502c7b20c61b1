"""Time series expressions over a currency pair's history.

A pair has at most one Silver row per date, however often it was ingested. Window partitions
are therefore bounded by the number of dates and need no salting.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from fxstrata.schemas import PAIR

TRADING_DAYS_PER_YEAR = 252


def pair_window() -> WindowSpec:
    """Return a window partitioned by currency pair."""
    return Window.partitionBy(*PAIR)


def ordered_pair_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return pair_window().orderBy("date")


def cumulative_pair_window() -> WindowSpec:
    """Return a window over a pair's rows up to and including the current row."""
    return ordered_pair_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def lag_by_pair(column: Column | str, offset: int = 1) -> Column:
    """Lag `column` by `offset` rows within each pair, regardless of date gaps."""
    return F.lag(column, offset).over(ordered_pair_window())


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from `old` to `new`; null if `old` is null or zero."""
    return F.try_divide(new - old, old) * 100.0


def log_return(rate_column: str = "exchange_rate") -> Column:
    """Return the log return relative to the pair's previous rate; null on its first row."""
    return F.log(F.col(rate_column) / lag_by_pair(rate_column))


def fast_round(value: Column, decimals: int) -> Column:
    """Round `value` half away from zero, matching `round` exactly but several times faster.

    The built-in converts via a decimal string, which is only needed near a rounding tie.
    """
    scaled = value * 10.0**decimals
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero turns a negative zero into zero.
    return F.when(use_fast_path, nearest / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def clip(value: Column, limit: float) -> Column:
    """Clamp `value` to [-limit, limit], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
