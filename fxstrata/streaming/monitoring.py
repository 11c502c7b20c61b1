"""Operational monitoring streams: feed health, data quality alerts and load runs."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxstrata.functions.dates import slot_start
from fxstrata.operators import feed, load_runs, quality
from fxstrata.schemas import BIGINT, DATE, SNAPSHOT_KEY, STRING, TIMESTAMP, schema
from fxstrata.sources.tables import AppendTable, KeyedTable
from fxstrata.store import RateStore
from fxstrata.streaming.runner import (
    deduplicate_stream,
    process_batches,
    publish_updates,
)


def feed_health(store: RateStore) -> KeyedTable:
    """Return the table of usable, failed and invalid response counts per UTC hour."""
    table_schema = schema(
        window_start=TIMESTAMP,
        responses=BIGINT,
        usable=BIGINT,
        failed=BIGINT,
        invalid=BIGINT,
    )
    return store.table("feed_health", table_schema, ["window_start"])


def start_feed_health(
    store: RateStore, responses_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate responses and count them by the hour in which they were received."""
    status = F.col("status")
    window_start = slot_start(F.col("received_at"), dt.timedelta(hours=1)).alias(
        "window_start"
    )

    def classify_responses(df: DataFrame) -> DataFrame:
        return feed.parse_responses(df).select("arrival_seq", window_start, status)

    hourly_df = (
        deduplicate_stream(responses_df, "arrival_seq", classify_responses)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == feed.USABLE).alias("usable"),
            F.count_if(status == feed.FAILED).alias("failed"),
            F.count_if(~status.isin(feed.USABLE, feed.FAILED)).alias("invalid"),
        )
    )
    return publish_updates(store, "health", hourly_df, feed_health(store), every)


def quality_alerts(store: RateStore) -> AppendTable:
    """Return the alerts table: a row per usable response and expected currency with no valid rate."""
    table_schema = schema(
        arrival_seq=BIGINT,
        currency_code=STRING,
        fetch_date=DATE,
        base_currency=STRING,
        reason=STRING,
    )
    return store.log("quality_alerts", table_schema)


def start_quality_alerts(
    store: RateStore,
    responses_df: DataFrame,
    settings_df: DataFrame,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Validate each response independently on arrival. Later responses never retract an alert."""

    def append_alerts(batch_df: DataFrame, tag: str) -> None:
        quality_alerts(store).append(
            quality.explode_missing_currencies(batch_df, settings_df), tag
        )

    def extract_currency_codes(df: DataFrame) -> DataFrame:
        usable_df = quality.with_codes(feed.with_entries(feed.usable_responses(df)))
        return usable_df.select(
            "arrival_seq", *SNAPSHOT_KEY, "quoted_codes", "valid_codes"
        )

    snapshots_df = deduplicate_stream(
        responses_df, "arrival_seq", extract_currency_codes
    )
    return process_batches(store, "alerts", snapshots_df, append_alerts, every)


def stored_load_runs(store: RateStore) -> KeyedTable:
    """Return the table of load runs (daily pulls, reruns and backfills) per base currency."""
    table_schema = schema(
        base_currency=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        pulls=BIGINT,
        first_date=DATE,
        last_date=DATE,
    )
    return store.table("load_runs", table_schema, load_runs.RUN_KEY)


def start_load_runs(
    store: RateStore, *, every: str | None = None, **source_options: str | int
) -> StreamingQuery:
    """Stream Bronze and sessionize its pulls into load runs.

    State is kept in the output table, so late pulls can update any run, even across restarts.
    """
    runs_table = stored_load_runs(store)

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        if not runs_table.find(tag):
            runs_table.merge(
                load_runs.compute_run_changes(runs_table.read(), batch_df), tag
            )

    pulls_df = store.bronze.stream(**source_options).select(
        *SNAPSHOT_KEY, "inserted_at"
    )
    return process_batches(store, "runs", pulls_df, merge_batch, every)
