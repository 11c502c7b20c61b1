"""Maintain the currency and calendar dimension tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.defaults import CALENDAR_BUFFER_DAYS, DEFAULT_BACKFILL_DAYS
from fxstrata.operators import dimensions
from fxstrata.store import RateStore


def upsert_currencies(store: RateStore, metadata: DataFrame | None = None) -> DataFrame:
    """Upsert manually maintained currency metadata and return the updated dimension.

    Without `metadata`, missing default currencies are inserted and existing rows are unchanged.
    """
    existing = store.currencies.read()
    if metadata is None:
        metadata = dimensions.seed_metadata(store.spark).join(
            existing, "currency_code", "left_anti"
        )
        if metadata.isEmpty():
            return existing
    merged = dimensions.merge_currencies(existing, metadata)
    # Skip no-op writes: a new version forces Gold to recheck all its dimension attributes.
    if store.gold.version() and merged.subtract(existing).isEmpty():
        return existing
    return store.currencies.replace(merged)


def sync_currency_list(store: RateStore, currency_lists: DataFrame) -> DataFrame:
    """Insert listed codes missing from the dimension and return all rows with their `source`."""
    existing = store.currencies.read()
    inserted = store.currencies.upsert(
        dimensions.fallback_currencies(existing, currency_lists)
    )
    return existing.withColumn("source", F.lit("stored")).unionByName(
        inserted.withColumn("source", F.lit("feed"))
    )


def add_calendar_dates(
    store: RateStore, start_date: dt.date, end_date: dt.date
) -> None:
    """Append missing dates in the range, preserving existing rows and any edits to them."""
    dates = dimensions.calendar(store.spark, start_date, end_date)
    missing_dates = dates.join(store.calendar.read(), "date", "left_anti")
    if not missing_dates.isEmpty():
        store.calendar.append(missing_dates)


def extend_calendar(
    store: RateStore, run_date: dt.date, lookback_days: int = DEFAULT_BACKFILL_DAYS
) -> None:
    """Extend the calendar to cover the lookback window and a buffer after `run_date`."""
    start_date = run_date - dt.timedelta(days=lookback_days)
    add_calendar_dates(
        store, start_date, run_date + dt.timedelta(days=CALENDAR_BUFFER_DAYS)
    )
