"""Streaming ingestion into Bronze. Polls must pass a high-water mark check; revisions bypass it."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from fxstrata.functions.dates import utc_moment
from fxstrata.operators import bronze, loads
from fxstrata.operators.joins import lookup
from fxstrata.plans.append import append_pulls, rejected_snapshots
from fxstrata.plans.dimensions import extend_calendar, upsert_currencies
from fxstrata.plans.journal import quarantine_lines
from fxstrata.plans.marks import get_current_watermarks
from fxstrata.schemas import BIGINT, DATE, SNAPSHOT_KEY, STRING, schema
from fxstrata.sources.landing import Landing
from fxstrata.sources.tables import AppendTable
from fxstrata.store import RateStore
from fxstrata.streaming.runner import deduplicate_stream, process_batches

_REVISIONS_STREAM = "revisions"

_POLL_OUTCOMES_SCHEMA = schema(
    arrival_seq=BIGINT,
    base_currency=STRING,
    status=STRING,
    api_date=DATE,
    bronze_date=DATE,
    rows_in_silver=BIGINT,
    missing_currencies=ArrayType(STRING),
    invalid_filtered_count=BIGINT,
    snapshot=schema(
        fetch_date=DATE,
        base_currency=STRING,
        raw_json=STRING,
        requested_base=STRING,
        requested_date=DATE,
        arrival_seq=BIGINT,
    ),
)


def poll_outcomes(store: RateStore) -> AppendTable:
    """Return the table of poll outcomes, including data quality results for loaded polls."""
    return store.log("poll_outcomes", _POLL_OUTCOMES_SCHEMA)


def start_poll_ingest(
    store: RateStore,
    responses_df: DataFrame,
    settings_df: DataFrame,
    *,
    metadata: DataFrame | None = None,
    clock: Callable[[], dt.datetime] = utc_moment,
    every: str | None = None,
) -> StreamingQuery:
    """Append polls newer than their base currency's high-water mark.

    Files must land in arrival order. A batch's outcomes are persisted before writing to Bronze.
    A replay reuses them instead of re-evaluating against high-water marks that the earlier
    attempt may have advanced.
    """
    with store.loading():
        upsert_currencies(store, metadata)

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        watermarks_df = get_current_watermarks(store)
        outcomes_df = poll_outcomes(store).append(
            loads.poll_outcomes(batch_df, settings_df, watermarks_df), tag
        )
        snapshots_df = loads.loaded_snapshots(outcomes_df)
        if not snapshots_df.isEmpty():
            now = utc_moment(clock())
            with store.loading():
                extend_calendar(store, now.date())
                append_pulls(store, snapshots_df, "arrival_seq", F.lit(now), tag)

    candidates_df = deduplicate_stream(
        loads.filter_polls(responses_df), "arrival_seq", loads.candidates
    )
    return process_batches(store, "polls", candidates_df, ingest_batch, every)


def start_revision_ingest(
    store: RateStore,
    pending_df: DataFrame,
    *,
    clock: Callable[[], dt.datetime] = utc_moment,
    every: str | None = None,
) -> StreamingQuery:
    """Append every valid submitted snapshot regardless of its date, and quarantine the rest.

    The highest `snapshot_seq` takes precedence. A snapshot that arrives after one superseding it
    is timestamped a microsecond before that one, so it enters the audit trail but is not served.
    """
    store.initialize()

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        rejected_snapshots(store).append(
            batch_df.filter(F.col("status") != bronze.APPENDED), tag
        )
        accepted_df = bronze.accepted_snapshots(batch_df)
        joined_df = lookup(
            accepted_df, _get_superseding_snapshots(store, accepted_df), SNAPSHOT_KEY
        )
        is_superseded = F.col("snapshot_seq") < F.col("leader.snapshot_seq")
        backdated_ts = F.timestamp_micros(F.unix_micros("leader.inserted_at") - 1)
        inserted_at = F.when(is_superseded, backdated_ts).otherwise(
            F.lit(utc_moment(clock()))
        )
        append_pulls(store, joined_df, "snapshot_seq", inserted_at, tag)

    checked_df = deduplicate_stream(pending_df, "snapshot_seq", bronze.check_snapshots)
    return process_batches(store, _REVISIONS_STREAM, checked_df, ingest_batch, every)


def start_line_quarantine(
    store: RateStore, job_name: str, landing: Landing, *, every: str | None = None
) -> StreamingQuery:
    """Start a companion stream that quarantines the landed lines `job_name` cannot read."""

    def quarantine_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine_lines(store, job_name, batch_df)

    unreadable_df = landing.unreadable_lines(as_stream=True)
    return process_batches(
        store, f"{job_name}_unreadable", unreadable_df, quarantine_batch, every
    )


def _get_superseding_snapshots(store: RateStore, batch_df: DataFrame) -> DataFrame:
    """Return the latest stored revision per date and base above the batch's minimum sequence."""
    revision_commits = [
        c for c in store.bronze.commits() if (c.tag or "").startswith(_REVISIONS_STREAM)
    ]
    has_later_seq = (
        F.col("snapshot_seq") > batch_df.select(F.min("snapshot_seq")).scalar()
    )
    latest = F.max(F.struct("snapshot_seq", "inserted_at")).alias("leader")
    return (
        store.bronze.scan(revision_commits)
        .filter(has_later_seq)
        .groupBy(*SNAPSHOT_KEY)
        .agg(latest)
    )
