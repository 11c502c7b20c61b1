"""An autoregressive model, pooled across all pairs, that predicts a change from lagged changes."""

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.series import percent_change, lag_by_pair
from fxstrata.models.features import clipped_change
from fxstrata.operators.gold import with_metrics
from fxstrata.schemas import RATE_KEY
from fxstrata.sources.scratch import materialize

LAGS = {"lag_1": 1, "lag_2": 2, "lag_3": 3}


def build_lag_features(silver: DataFrame) -> DataFrame:
    """Return rates with their clipped `change` and its lags, dropping rows with a missing lag."""
    lags = [lag_by_pair("change", offset).alias(name) for name, offset in LAGS.items()]
    previous_rate = lag_by_pair("exchange_rate").alias("previous_rate")
    return (
        with_metrics(silver)
        .withColumn("change", clipped_change())
        .select(*RATE_KEY, "exchange_rate", previous_rate, "change", *lags)
        .dropna(subset=list(LAGS))
    )


def fit(training: DataFrame) -> list[float]:
    """Fit by least squares and return the intercept followed by one weight per lag.

    Returns the minimum-norm solution if the fit is not unique. The normal equations are
    aggregated in a single pass, and only that row of sums is collected to the driver.
    """
    terms = [F.lit(1.0), *map(F.col, LAGS), F.col("change")]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = training.agg(
        *(F.zeroifnull(F.sum(terms[i] * terms[j])) for i, j in index_pairs)
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = total
    pseudoinverse = np.linalg.pinv(moments[:-1, :-1], rcond=1e-12, hermitian=True)
    return (pseudoinverse @ moments[:-1, -1]).tolist()


def backtest(silver: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on dates before `cutoff` and compute `predicted_rate` for dates on or after it."""
    features = materialize(build_lag_features(silver))
    intercept, *weights = fit(features.filter(F.col("date") < F.lit(cutoff)))
    predicted_change = sum(
        (F.col(lag) * weight for lag, weight in zip(LAGS, weights)), F.lit(intercept)
    )
    predicted_rate = F.col("previous_rate") * (1 + predicted_change / 100)
    return features.filter(F.col("date") >= F.lit(cutoff)).select(
        *RATE_KEY,
        "exchange_rate",
        "previous_rate",
        predicted_rate.alias("predicted_rate")
    )


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the model and a no-change baseline, in percent of the actual rate."""
    forecasts = F.create_map(
        F.lit("autoregression"), "predicted_rate", F.lit("no_change"), "previous_rate"
    )
    error = percent_change(F.col("forecast_rate"), F.col("exchange_rate"))
    return (
        predictions.select(
            "exchange_rate", F.explode(forecasts).alias("forecast", "forecast_rate")
        )
        .groupBy("forecast")
        .agg(
            F.count("*").alias("examples"),
            F.avg(F.abs(error)).alias("mean_absolute_error_pct"),
            F.sqrt(F.avg(error * error)).alias("root_mean_square_error_pct"),
        )
    )
