"""Load jobs and dimension table maintenance."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstrata.operators import bronze, loads, quality, settings
from fxstrata.plans import append, dimensions, loading
from fxstrata.plans.journal import Journal
from fxstrata.queries.common import (
    AS_OF,
    create_empty_store,
    create_seeded_store,
    tables,
)
from fxstrata.sources.landing import Landing
from fxstrata.sources.scratch import scratch_folder

_LOAD_INPUTS = ("feed_responses", "load_settings", "currency_metadata")


def daily_incremental_load(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Load each configured base's latest poll if its date is new, and validate it."""
    responses, load_settings, metadata = tables(spark, data_dir, *_LOAD_INPUTS)
    store = create_seeded_store(spark, data_dir)
    return loading.run_daily_load(
        store,
        responses,
        load_settings,
        as_of.date(),
        metadata=metadata,
        loaded_at=as_of,
    )


def historical_backfill(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Backfill each configured base and return the load outcome for every date."""
    responses, load_settings, metadata = tables(spark, data_dir, *_LOAD_INPUTS)
    store = create_seeded_store(spark, data_dir)
    return loading.run_backfill(
        store,
        responses,
        load_settings,
        as_of.date(),
        metadata=metadata,
        loaded_at=as_of,
    )


def load_journal(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Run a backfill, then a daily load, and return the logged outcomes and validation results."""
    responses, load_settings, metadata = tables(spark, data_dir, *_LOAD_INPUTS)
    store = create_seeded_store(spark, data_dir)
    for run in (loading.run_backfill, loading.run_daily_load):
        run(
            store,
            responses,
            load_settings,
            as_of.date(),
            metadata=metadata,
            loaded_at=as_of,
        )
    return Journal(store).outcomes().drop("run_at", "actual_date", "error")


def backfill_summary(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Count the loaded, skipped and failed backfill dates per base currency."""
    responses, load_settings = tables(
        spark, data_dir, "feed_responses", "load_settings"
    )
    spans = settings.backfill_spans(load_settings)
    return loads.count_backfill_outcomes(
        loads.backfill_outcomes(responses, spans, as_of.date()), spans
    )


def backfill_missing_dates(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Find weekdays that need a backfill because their snapshot is missing or incomplete."""
    raw_rates, load_settings = tables(spark, data_dir, "raw_rates", "load_settings")
    return quality.find_dates_to_backfill(raw_rates, load_settings, as_of.date())


def feed_files_to_gold(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Write raw responses to a landing zone as JSON Lines, then build Gold in a new store."""
    responses, metadata = tables(spark, data_dir, "feed_responses", "currency_metadata")
    landing = Landing(spark, scratch_folder(spark, "landing"))
    landing.land(responses)
    return loading.build_from_landing(
        landing.folder, create_empty_store(spark), as_of, metadata=metadata
    )


def bronze_append(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Append the pending snapshots to Bronze and report any rejections with their reasons."""
    (pending,) = tables(spark, data_dir, "pending_snapshots")
    return append.append_snapshots(create_seeded_store(spark, data_dir), pending, as_of)


def bronze_high_water_marks(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return the latest loaded date and its lag for each base currency."""
    return bronze.load_lag(
        *tables(spark, data_dir, "raw_rates", "load_settings"), as_of.date()
    )


def expected_currency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each base's configured target list into its expected currency codes."""
    return settings.expected_currencies(*tables(spark, data_dir, "load_settings"))


def currency_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency dimension after upserting the manually maintained metadata."""
    (metadata,) = tables(spark, data_dir, "currency_metadata")
    return dimensions.upsert_currencies(create_seeded_store(spark, data_dir), metadata)


def currency_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency dimension after inserting new codes from the feed's currency list."""
    (currency_lists,) = tables(spark, data_dir, "currency_lists")
    return dimensions.sync_currency_list(
        create_seeded_store(spark, data_dir), currency_lists
    )


def calendar_dimension_extend(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return the date dimension after extending it over the lookback period and forward buffer."""
    store = create_seeded_store(spark, data_dir)
    dimensions.extend_calendar(store, as_of.date())
    return store.calendar.read()
