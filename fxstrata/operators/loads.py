"""Determine which landed responses to load into Bronze, for all bases and dates at once.

Each decision is an outcome row with a `status`. Loaded rows also include their quality metrics
and, in `snapshot`, the row to append.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.codes import coalesce_default_targets
from fxstrata.functions.dates import is_weekday
from fxstrata.operators import feed
from fxstrata.operators.joins import lookup
from fxstrata.operators.ordering import max_before, latest_rows, scan, split_hot_keys
from fxstrata.operators.quality import (
    QUALITY_METRIC_COLUMNS,
    invalid_rate_codes,
    quality_metrics,
    with_codes,
)
from fxstrata.operators.settings import backfill_dates, expected_currencies
from fxstrata.schemas import SNAPSHOT_KEY

LOADED = "loaded"
NO_NEW_DATA = "no_new_data"
SKIPPED = "skipped_non_trading_day"
ERROR = "error"

_DETAIL_COLUMNS = [*QUALITY_METRIC_COLUMNS, "filtered_out", "snapshot"]


def filter_polls(responses: DataFrame) -> DataFrame:
    """Return responses to requests for the latest rates rather than for a specific date."""
    return responses.filter(F.col("requested_date").isNull())


def candidates(responses: DataFrame) -> DataFrame:
    """Parse each response into a load candidate for its requested base. Supports streaming."""
    snapshot = F.struct(
        *SNAPSHOT_KEY,
        feed.as_snapshot().alias("raw_json"),
        *feed.REQUEST_KEY,
        "arrival_seq",
    )
    parsed = feed.with_entries(feed.parse_responses(responses)).withColumn(
        "snapshot", snapshot
    )
    return with_codes(parsed).select(
        "arrival_seq",
        F.col("requested_base").alias("base_currency"),
        F.col("requested_date").alias("date"),
        F.col("status").alias("verdict"),
        F.col("error").alias("feed_error"),
        F.col("fetch_date").alias("returned_date"),
        F.when(feed.is_usable(), F.col("fetch_date")).alias("api_date"),
        "quoted_codes",
        "valid_codes",
        "snapshot",
    )


def daily_outcomes(
    responses: DataFrame, settings: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Check each configured base's latest poll against its watermark, ignoring earlier polls.

    A poll that returned a different base counts for both bases, so a rerun does not reload it.
    """
    latest_polls = candidates(
        latest_rows(filter_polls(responses), ["requested_base"], ["arrival_seq"])
    )
    bases = (
        expected_currencies(settings)
        .join(latest_polls, "base_currency", "left")
        .join(watermarks, "base_currency", "left")
        .withColumn("bronze_date", F.greatest("stored_date", "polled_date"))
    )
    return _finalize_outcomes(bases, _incremental_load_status()).select(
        "base_currency", "status", "api_date", "bronze_date", "error", *_DETAIL_COLUMNS
    )


def poll_outcomes(
    polls: DataFrame, settings: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Evaluate distinct poll `candidates` in arrival order, advancing the watermark after each.

    A poll only advances its requested base's watermark, so batch boundaries do not affect results.
    """
    keys, order = ["base_currency"], ["arrival_seq"]
    scanned = scan(
        split_hot_keys(polls, keys, order),
        keys,
        order,
        seen=max_before(F.col("api_date")),
    )
    base_state = watermarks.join(expected_currencies(settings), keys, "full")
    enriched = lookup(scanned, base_state, keys).withColumns(
        {
            "bronze_date": F.greatest("polled_date", "seen"),
            "expected_currencies": coalesce_default_targets(
                F.col("expected_currencies")
            ),
        }
    )
    return _finalize_outcomes(enriched, _incremental_load_status()).select(
        "arrival_seq",
        "base_currency",
        "status",
        "api_date",
        "bronze_date",
        *QUALITY_METRIC_COLUMNS,
        "snapshot",
    )


def backfill_outcomes(
    responses: DataFrame, spans: DataFrame, run_date: dt.date
) -> DataFrame:
    """Determine the outcome of each date in each base's backfill span from its latest response.

    For a non-trading day the feed returns the previous trading day, which identifies holidays.
    """
    weekday_responses = responses.filter(is_weekday(F.col("requested_date")))
    latest = candidates(
        latest_rows(weekday_responses, feed.REQUEST_KEY, ["arrival_seq"])
    )
    feed_status = F.col("verdict")
    status = (
        F.when(~is_weekday(F.col("date")), SKIPPED)
        .when(
            feed_status.isNull() | feed_status.isin(feed.FAILED, feed.MALFORMED), ERROR
        )
        .when(~F.col("returned_date").eqNullSafe(F.col("date")), SKIPPED)
        .when(feed_status != feed.USABLE, ERROR)
        .otherwise(LOADED)
    )
    dates = backfill_dates(spans, run_date).join(
        latest, ["base_currency", "date"], "left"
    )
    return _finalize_outcomes(dates, status).select(
        "base_currency",
        "date",
        "status",
        F.when(F.col("status") == SKIPPED, F.col("returned_date")).alias("actual_date"),
        "error",
        *_DETAIL_COLUMNS,
    )


def count_backfill_outcomes(outcomes: DataFrame, spans: DataFrame) -> DataFrame:
    """Count loaded, skipped and failed dates per base. A base with an empty span gets zeros."""
    statuses = (LOADED, SKIPPED, ERROR)
    counts = outcomes.groupBy("base_currency").agg(
        *(F.count_if(F.col("status") == status).alias(status) for status in statuses)
    )
    summary = spans.select("base_currency", "days").join(
        counts, "base_currency", "left"
    )
    return summary.fillna(0, subset=list(statuses))


def loaded_snapshots(outcomes: DataFrame) -> DataFrame:
    """Return the snapshot rows in `outcomes` to append to Bronze."""
    return outcomes.filter(F.col("status") == LOADED).select("snapshot.*")


def matches_requested_date() -> Column:
    """Check whether a parsed response is a poll or returned exactly the requested weekday."""
    requested = F.col("requested_date")
    return requested.isNull() | (
        is_weekday(requested) & (requested == F.col("fetch_date"))
    )


def _incremental_load_status() -> Column:
    """Mark only strictly newer dates as loaded. Revisions must be ingested explicitly."""
    return (
        F.when(F.col("api_date").isNull(), ERROR)
        .when(F.col("api_date") <= F.col("bronze_date"), NO_NEW_DATA)
        .otherwise(LOADED)
    )


def _finalize_outcomes(df: DataFrame, status: Column) -> DataFrame:
    details = quality_metrics() | {
        "filtered_out": invalid_rate_codes(),
        "snapshot": F.col("snapshot"),
    }
    error_reason = F.coalesce("feed_error", "verdict", F.lit("no_response"))
    return df.withColumn("status", status).withColumns(
        {
            name: F.when(F.col("status") == LOADED, value)
            for name, value in details.items()
        }
        | {"error": F.when(F.col("status") == ERROR, error_reason)}
    )
