"""Streaming jobs that run until all available dataset files have been processed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstrata.operators import bronze, silver
from fxstrata.queries.common import AS_OF, create_seeded_store
from fxstrata.sources.dataset import Dataset
from fxstrata.streaming import ingest, monitoring, serving


def scheduled_ingest_stream(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Ingest only polls dated after Bronze's high-water mark and return every poll's outcome."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(spark, data_dir)
    ingest.start_poll_ingest(
        store,
        dataset.stream("feed_responses"),
        dataset.read("load_settings"),
        metadata=dataset.read("currency_metadata"),
        clock=lambda: as_of,
    ).awaitTermination()
    outcomes = ingest.poll_outcomes(store).read()
    return outcomes.select(
        "arrival_seq", "base_currency", "status", "api_date", "bronze_date"
    )


def stream_revision_append(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Ingest late and revised snapshots and return Silver with each rate's source snapshot."""
    pending = Dataset(spark, data_dir).stream("pending_snapshots")
    store = create_seeded_store(spark, data_dir)
    ingest.start_revision_ingest(store, pending, clock=lambda: as_of).awaitTermination()
    latest_pulls = bronze.get_latest_pulls(store.bronze.read())
    return silver.explode_rates(latest_pulls, "snapshot_seq").drop("load_timestamp")


def stream_gold_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold from the stream of Bronze appends and return the resulting table."""
    store = create_seeded_store(spark, data_dir)
    serving.start_gold_upkeep(store).awaitTermination()
    return store.gold.read()


def stream_latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per base currency, as maintained by the streaming job."""
    store = create_seeded_store(spark, data_dir)
    serving.start_latest_board(store).awaitTermination()
    return serving.latest_board(store).read()


def stream_conversion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed conversion requests into daily totals per pair."""
    requests = Dataset(spark, data_dir).stream("rate_requests")
    store = create_seeded_store(spark, data_dir)
    serving.start_conversion_totals(store, requests).awaitTermination()
    return serving.conversion_totals(store).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, failed and invalid feed responses per hour."""
    responses = Dataset(spark, data_dir).stream("feed_responses")
    store = create_seeded_store(spark, data_dir)
    monitoring.start_feed_health(store, responses).awaitTermination()
    return monitoring.feed_health(store).read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each expected currency that has no valid rate in a feed response."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(spark, data_dir)
    responses = dataset.stream("feed_responses")
    load_settings = dataset.read("load_settings")
    monitoring.start_quality_alerts(store, responses, load_settings).awaitTermination()
    return monitoring.quality_alerts(store).read()


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed Bronze appends into load runs: daily pulls, reruns and backfills."""
    store = create_seeded_store(spark, data_dir)
    monitoring.start_load_runs(store).awaitTermination()
    return monitoring.stored_load_runs(store).read()
