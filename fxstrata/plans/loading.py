"""Load feed responses from the landing zone into a store: daily, backfill and initial loads."""

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fxstrata.functions.dates import utc_moment
from fxstrata.operators import feed, loads
from fxstrata.operators.settings import backfill_spans
from fxstrata.plans.append import append_pulls
from fxstrata.plans.dimensions import extend_calendar, upsert_currencies
from fxstrata.plans.journal import Journal
from fxstrata.plans.marks import get_current_watermarks
from fxstrata.schemas import FEED_RESPONSES, SNAPSHOT_KEY, STRING, schema
from fxstrata.sources.landing import Landing
from fxstrata.sources.scratch import materialize
from fxstrata.sources.tables import AppendTable
from fxstrata.store import RateStore

_BUILD_TAG = "build"


def run_daily_load(
    store: RateStore,
    responses: DataFrame,
    settings: DataFrame,
    run_date: dt.date | None = None,
    *,
    metadata: DataFrame | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Append each configured base's latest poll if it has a newer date, and return the outcomes.

    Missing tables and views are created, `metadata` is upserted into the currency dimension, and
    the calendar is extended if anything loads. Loaded rows include data quality results, and all
    outcomes are recorded in the `Journal`. The append runs last and advances the high-water marks,
    so a rerun neither duplicates nor skips data.
    """
    loaded_at = utc_moment(loaded_at)
    outcomes = materialize(
        loads.daily_outcomes(responses, settings, get_current_watermarks(store))
    )
    snapshots = loads.loaded_snapshots(outcomes)
    tag = None if snapshots.isEmpty() else f"daily-{uuid.uuid4().hex}"
    journal_outcomes = outcomes.withColumnRenamed("api_date", "date")
    with store.loading():
        _write_concurrently(
            lambda: upsert_currencies(store, metadata),
            lambda: tag and extend_calendar(store, run_date or loaded_at.date()),
            lambda: Journal(store).record("daily", loaded_at, tag, journal_outcomes),
        )
        if tag:
            append_pulls(store, snapshots, "arrival_seq", F.lit(loaded_at), tag)
    return outcomes.drop("error", "filtered_out", "snapshot")


def run_backfill(
    store: RateStore,
    responses: DataFrame,
    settings: DataFrame,
    run_date: dt.date | None = None,
    days: int | None = None,
    *,
    metadata: DataFrame | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load every trading day in each base's span, or the last `days`, and return per-date outcomes.

    The store and its dimensions are set up as for the daily load, with the calendar covering the
    longest span. Dates already in Bronze are reloaded, which allows a backfill to repair them.
    The outcomes and their counts are recorded in the `Journal`.
    """
    loaded_at = utc_moment(loaded_at)
    run_date = run_date or loaded_at.date()
    spans = backfill_spans(settings, days)
    max_days = spans.agg(F.greatest(F.max("days"), F.lit(0))).first()[0]
    outcomes = materialize(loads.backfill_outcomes(responses, spans, run_date))
    tag = f"backfill-{uuid.uuid4().hex}"
    counts = loads.count_backfill_outcomes(outcomes, spans)
    with store.loading():
        _write_concurrently(
            lambda: upsert_currencies(store, metadata),
            lambda: extend_calendar(store, run_date, max_days),
            lambda: Journal(store).record("backfill", loaded_at, tag, outcomes, counts),
        )
        append_pulls(
            store,
            loads.loaded_snapshots(outcomes),
            "arrival_seq",
            F.lit(loaded_at),
            tag,
        )
    return outcomes.drop("filtered_out", "snapshot")


def _write_concurrently(*writes: Callable[[], object]) -> None:
    """Run small writes to different tables concurrently. Raise any failure after all complete."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()


def rejected_responses(store: RateStore) -> AppendTable:
    """Return the quarantine table of responses that yield no snapshot, each with its `reason`."""
    return store.log("rejected_responses", schema(FEED_RESPONSES, reason=STRING))


def build_from_landing(
    landing_folder: str,
    store: RateStore,
    run_time: dt.datetime | None = None,
    *,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Populate a new store from all responses in a landing folder and return its Gold rows.

    The build is idempotent: a rerun completes an interrupted build and adds nothing else.
    """
    if any(commit.tag != _BUILD_TAG for commit in store.bronze.commits()):
        raise ValueError(
            f"{store.root} already holds pulls, which a build would supersede"
        )
    run_time = utc_moment(run_time)
    landing = Landing(store.spark, landing_folder)
    parsed = feed.with_entries(
        feed.parse_responses(feed.deduplicate_responses(landing.read()))
    )
    is_usable = feed.is_usable()
    observation = Observation()
    # Partition by `is_rejected` so the quarantine and Bronze writes each scan only their own rows.
    validated = materialize(
        parsed.filter(~is_usable | loads.matches_requested_date())
        .withColumns(
            {"raw_json": feed.as_snapshot(), "body": F.when(~is_usable, F.col("body"))}
        )
        .withColumn("is_rejected", ~is_usable)
        .drop("entries")
        .observe(
            observation, F.min(F.when(is_usable, F.col("arrival_seq"))).alias("lowest")
        ),
        apart="is_rejected",
    )
    min_sequence = observation.get["lowest"]

    invalid_responses = validated.filter("is_rejected").withColumnRenamed(
        "status", "reason"
    )
    corrupt_lines = landing.unreadable_lines().select(
        F.col("line").alias("body"), F.lit("unreadable_line").alias("reason")
    )
    rejected = invalid_responses.unionByName(corrupt_lines, allowMissingColumns=True)
    snapshots = validated.filter(~F.col("is_rejected")).select(
        *SNAPSHOT_KEY, "raw_json", *feed.REQUEST_KEY, "arrival_seq"
    )
    with store.loading():
        rejected_responses(store).append(rejected, _BUILD_TAG)
        upsert_currencies(store, metadata)
        extend_calendar(store, run_time.date())
        append_pulls(
            store, snapshots, "arrival_seq", F.lit(run_time), _BUILD_TAG, min_sequence
        )
    return store.aggregated_rates()
