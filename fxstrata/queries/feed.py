"""Queries over the raw feed responses."""

from pyspark.sql import DataFrame, SparkSession

from fxstrata.operators import dimensions, feed
from fxstrata.queries.common import read_bronze, read_requests, read_responses, tables


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status and, if valid, its snapshot payload."""
    return feed.normalize_responses(*tables(spark, data_dir, "feed_responses"))


def feed_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published quotes for each configured base and its target currencies."""
    (load_settings,) = tables(spark, data_dir, "load_settings")
    return feed.latest_quotes(read_responses(spark, data_dir), load_settings)


def feed_dated_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's quote from the last publication date on or before its date."""
    return feed.get_quotes_as_of(
        read_requests(spark, data_dir), read_responses(spark, data_dir)
    )


def currency_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping currency list pages into one catalogue of codes and names."""
    return dimensions.currency_catalogue(*tables(spark, data_dir, "currency_lists"))


def feed_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the feed and Silver, such as revisions the daily load skipped."""
    return feed.reconcile_with_silver(
        read_responses(spark, data_dir), read_bronze(spark, data_dir)
    )


def inferred_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer weekday market holidays from the feed responses."""
    return feed.inferred_holidays(read_responses(spark, data_dir))


def feed_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed outages and their end times for each base currency."""
    return feed.find_outages(read_responses(spark, data_dir))
