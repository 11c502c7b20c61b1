"""Market analytics: returns, risk, co-movement and fitted models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstrata.models import (
    arbitrage,
    clusters,
    comovement,
    forecast,
    regimes,
    revision_risk,
    trends,
)
from fxstrata.operators import indicators, network, periods, sketches
from fxstrata.plans import publish
from fxstrata.queries.common import (
    read_all_pulls,
    read_silver,
    read_snapshots,
    create_seeded_store,
    tables,
)

FORECAST_CUTOFF = dt.date(2024, 1, 1)
REVISION_CUTOFF = dt.date(2023, 12, 15)


def monthly_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low and close (OHLC) rates for each pair."""
    return periods.monthly_ohlc(read_silver(spark, data_dir))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-week, one-month, one-year and year-to-date returns for each pair."""
    return periods.trailing_returns(read_silver(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility over a rolling window of 20 returns, per pair and date."""
    return indicators.rolling_volatility(read_silver(spark, data_dir))


def smoothed_rate_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted (EWMA) rate and volatility for each pair."""
    return indicators.smoothed_rate_and_risk(read_silver(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest gains and ten largest losses for each date."""
    (currencies,) = tables(spark, data_dir, "dim_currencies")
    return indicators.top_movers(read_silver(spark, data_dir), currencies)


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a rate crosses its seven-row moving average."""
    return indicators.average_crossovers(read_silver(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery for each pair."""
    return indicators.max_drawdown(read_silver(spark, data_dir))


def base_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked strength index for each base against all its targets."""
    return indicators.strength_index(read_snapshots(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily rate changes per target currency."""
    return sketches.change_quantiles(read_silver(spark, data_dir))


def approx_active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of pairs and bases per month, per year and overall."""
    return sketches.active_pairs(read_silver(spark, data_dir))


def pegged_currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into blocs connected by pegged exchange rates."""
    return network.pegged_blocs(read_silver(spark, data_dir))


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day conversion cycles that return more than the starting amount."""
    return arbitrage.find_arbitrage_cycles(read_silver(spark, data_dir))


def change_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of rate changes between targets of the same base."""
    return comovement.change_correlations(read_silver(spark, data_dir))


def base_common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant factor in each base's rate changes, with each target's loading."""
    return comovement.common_factor(read_silver(spark, data_dir))


def pair_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend model per pair to measure the rate and consistency of its drift."""
    return trends.fit_pair_trends(read_silver(spark, data_dir))


def pair_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into four groups by drift, volatility and frequency of unchanged rates."""
    return clusters.cluster_pairs(read_silver(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low- and high-volatility regimes per pair, including devaluations and peg breaks."""
    return regimes.volatility_regimes(read_silver(spark, data_dir))


def next_rate_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Backtest one-step-ahead rate forecasts from a single model trained on all pairs."""
    return publish.backtest_forecast(create_seeded_store(spark, data_dir), cutoff)


def forecast_backtest_errors(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Compare forecast errors against a naive no-change baseline."""
    return forecast.backtest_errors(
        forecast.backtest(read_silver(spark, data_dir), cutoff)
    )


def revision_risk_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = REVISION_CUTOFF
) -> DataFrame:
    """Estimate each new snapshot's revision probability, to prioritize which to pull again."""
    return revision_risk.backtest(read_all_pulls(spark, data_dir), cutoff)
