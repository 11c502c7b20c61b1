"""Resolve load settings into target currencies and backfill dates for each base currency."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BACKFILL_DAYS, DEFAULT_BASE
from fxstrata.functions.codes import code_list, coalesce_default_targets
from fxstrata.functions.dates import date_span
from fxstrata.schemas import LOAD_SETTINGS


def single_base_settings(
    spark: SparkSession,
    base: str = DEFAULT_BASE,
    targets: str | None = None,
    backfill_days: int | None = None,
) -> DataFrame:
    """Build load settings for one base. `targets` is comma-separated; None uses the defaults."""
    return spark.createDataFrame(
        [(base.upper(), targets, backfill_days)], LOAD_SETTINGS
    )


def expected_currencies(settings: DataFrame) -> DataFrame:
    """Parse each configured base's manually entered targets into a normalized, sorted list."""
    used_default = F.col("target_currencies").isNull()
    return settings.select(
        "base_currency",
        _expected_currencies_column(),
        used_default.alias("used_default"),
    )


def with_expected_currencies(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add `expected_currencies` for each row's base, using the defaults for unconfigured bases."""
    joined = df.join(
        settings.select("base_currency", _expected_currencies_column()),
        "base_currency",
        "left",
    )
    return joined.withColumn(
        "expected_currencies", coalesce_default_targets(F.col("expected_currencies"))
    )


def backfill_spans(settings: DataFrame, days: int | None = None) -> DataFrame:
    """Return each base's expected currencies and backfill length. `days` overrides the settings."""
    lookback_days = F.coalesce(
        F.lit(days), "backfill_days", F.lit(DEFAULT_BACKFILL_DAYS)
    )
    return settings.select(
        "base_currency", lookback_days.alias("days"), _expected_currencies_column()
    )


def backfill_dates(spans: DataFrame, run_date: dt.date) -> DataFrame:
    """Explode each base's span into dates ending on `run_date`. Negative spans yield no rows."""
    end_date = F.lit(run_date)
    dates = F.explode(date_span(F.date_sub(end_date, "days"), end_date))
    # Repartition first so that exploding the small settings table runs in parallel.
    repartitioned = spans.repartition("base_currency")
    return repartitioned.select(
        "base_currency", dates.alias("date"), "expected_currencies"
    )


def _expected_currencies_column() -> Column:
    return coalesce_default_targets(code_list(F.col("target_currencies"))).alias(
        "expected_currencies"
    )
