"""Writes to the append-only Bronze log."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.dates import utc_moment
from fxstrata.operators import bronze
from fxstrata.schemas import BIGINT, SNAPSHOT_KEY, STRING, TRACED_RAW_RATES, schema
from fxstrata.sources.dataset import Dataset
from fxstrata.sources.scratch import materialize
from fxstrata.sources.tables import AppendTable
from fxstrata.store import RateStore

_IMPORT_TAG = "import"


def rejected_snapshots(store: RateStore) -> AppendTable:
    """Return the quarantine table for submitted payloads that failed Bronze validation."""
    table_schema = schema(snapshot_seq=BIGINT, status=STRING, payload=STRING)
    return store.log("rejected_snapshots", table_schema)


def append_pulls(
    store: RateStore,
    snapshots: DataFrame,
    sequence_column: str,
    inserted_at: Column,
    tag: str | None = None,
    min_sequence: int | None = None,
) -> DataFrame:
    """Append valid snapshots as new pulls and return the written rows.

    New IDs exceed all existing IDs and increase with `sequence_column`, which must hold unique
    integers. Offsetting that column avoids a global sort and keeps IDs deterministic across task
    retries. If `min_sequence` is provided, `snapshots` is read only once.
    """
    version = store.bronze.version()
    offset = F.col(sequence_column) - (
        snapshots.select(F.min(sequence_column)).scalar()
        if min_sequence is None
        else min_sequence
    )
    pulls = snapshots.withColumns(
        {"id": offset + _get_max_id(store) + 1, "inserted_at": inserted_at}
    )
    return store.bronze.append(_prepare_for_write(pulls), tag, after=version)


def append_snapshots(
    store: RateStore,
    pending: DataFrame,
    loaded_at: dt.datetime | None = None,
    *,
    batch: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append valid snapshots of any date, quarantine invalid ones, and return each one's status.

    Passing a `batch` name makes the append idempotent. With `strict`, any invalid payload
    raises ValueError before anything is written.
    """
    validated = materialize(bronze.check_snapshots(pending.distinct()))
    rejected = validated.filter(F.col("status") != bronze.APPENDED)
    if strict and (invalid_row := rejected.select("snapshot_seq", "status").first()):
        raise ValueError(
            f"snapshot {invalid_row.snapshot_seq} is malformed: {invalid_row.status}"
        )

    tag = f"batch-{batch}" if batch else None
    quarantined = rejected_snapshots(store).append(rejected, tag)
    inserted_at = F.lit(utc_moment(loaded_at))
    pulls = append_pulls(
        store, bronze.accepted_snapshots(validated), "snapshot_seq", inserted_at, tag
    )
    appended = pulls.select(
        "snapshot_seq",
        F.lit(bronze.APPENDED).alias("status"),
        "id",
        *SNAPSHOT_KEY,
        "inserted_at",
    )
    return appended.unionByName(quarantined.drop("payload"), allowMissingColumns=True)


def import_dataset(store: RateStore, dataset: Dataset) -> None:
    """Copy a dataset's Bronze log and dimensions into an empty store, preserving IDs."""
    tables = (store.bronze, store.calendar, store.currencies)
    if any(commit.tag != _IMPORT_TAG for table in tables for commit in table.commits()):
        raise ValueError(f"{store.root} already holds data")
    with store.loading():
        store.currencies.replace(dataset.read("dim_currencies"), _IMPORT_TAG)
        store.calendar.append(dataset.read("dim_dates"), _IMPORT_TAG)
        store.bronze.append(_prepare_for_write(dataset.read("raw_rates")), _IMPORT_TAG)


def _prepare_for_write(pulls: DataFrame) -> DataFrame:
    """Add missing Bronze columns as nulls and sort so date filters can skip Parquet row groups."""
    missing_columns = {
        column.name: F.lit(None).cast(column.dataType)
        for column in TRACED_RAW_RATES
        if column.name not in pulls.columns
    }
    return pulls.withColumns(missing_columns).sortWithinPartitions(*SNAPSHOT_KEY)


def _get_max_id(store: RateStore) -> int:
    """Return the max Bronze ID, or 0. IDs only increase, so the latest non-empty commit suffices."""
    for commit in reversed(store.bronze.commits()):
        max_id = store.bronze.scan([commit]).agg(F.max("id")).first()[0]
        if max_id is not None:
            return max_id
    return 0
