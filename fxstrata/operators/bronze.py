"""Bronze layer: snapshot validation, pull deduplication and per-base high-water marks."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.codes import null_if_empty
from fxstrata.functions.dates import iso_date, utc_moment
from fxstrata.functions.payloads import (
    JSON_TEXT,
    evaluate_once,
    extract,
    parse_document,
)
from fxstrata.operators.ordering import latest_rows
from fxstrata.schemas import PULL_ORDER, RAW_RATES, SNAPSHOT_KEY

APPENDED = "appended"
HEADER_SCHEMA = f"struct<date: {JSON_TEXT}, base: {JSON_TEXT}>"


def get_latest_pulls(bronze: DataFrame) -> DataFrame:
    """Return the latest pull for each date and base, even if its payload is invalid."""
    return latest_rows(bronze, SNAPSHOT_KEY, PULL_ORDER)


def drop_superseded_pulls(new_pulls: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keep the `new_pulls` that are the latest for their date and base across all of `bronze`.

    Reads no payloads from `bronze` and skips files older than the earliest new pull.
    """
    min_inserted_at = new_pulls.select(F.min("inserted_at")).scalar()
    sort_key = F.struct(*PULL_ORDER)
    recent_pulls = bronze.filter(F.col("inserted_at") >= min_inserted_at)
    latest = recent_pulls.groupBy(*SNAPSHOT_KEY).agg(F.max(sort_key).alias("lead"))
    candidates = get_latest_pulls(new_pulls.select(*RAW_RATES.names)).join(
        latest, SNAPSHOT_KEY
    )
    return candidates.filter(sort_key >= F.col("lead")).drop("lead")


def filter_as_of(bronze: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return the Bronze rows inserted at or before `timestamp`."""
    return bronze.filter(F.col("inserted_at") <= F.lit(utc_moment(timestamp)))


def high_water_marks(bronze: DataFrame) -> DataFrame:
    """Return each base's latest rate date as `latest_date`, regardless of payload validity."""
    return bronze.groupBy("base_currency").agg(F.max("fetch_date").alias("latest_date"))


def advance_high_water_marks(traced_bronze: DataFrame, earlier: DataFrame) -> DataFrame:
    """Advance the `earlier` polling high-water marks with the pulls in `traced_bronze`.

    `stored_date` is the latest date stored for a base. `polled_date` differs only when the feed
    responded to a poll with a different base: it attributes that pull to the requested base.
    """
    was_polled = F.isnotnull("requested_base") & F.isnull("requested_date")
    polled_base = F.when(was_polled, F.col("requested_base")).otherwise(
        F.col("base_currency")
    )
    null_date = F.lit(None).cast("date")
    unpivoted = F.stack(
        F.lit(2),
        "base_currency",
        "fetch_date",
        null_date,
        polled_base,
        null_date,
        "fetch_date",
    )
    max_dates = [F.max(name).alias(name) for name in ("stored_date", "polled_date")]
    return (
        earlier.union(traced_bronze.select(unpivoted))
        .groupBy("base_currency")
        .agg(*max_dates)
    )


def load_lag(bronze: DataFrame, settings: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each stored or configured base's high-water mark and its days behind `run_date`."""
    return (
        high_water_marks(bronze)
        .join(settings.select("base_currency"), "base_currency", "full")
        .withColumn("days_behind", F.datediff(F.lit(run_date), "latest_date"))
    )


def snapshot_key(header: Column) -> dict[str, Column]:
    """Extract `fetch_date` and `base_currency` from a `HEADER_SCHEMA` struct; null if invalid."""
    return {
        "fetch_date": iso_date(header["date"].cast("string")),
        "base_currency": null_if_empty(header["base"].cast("string")),
    }


def check_snapshots(pending: DataFrame) -> DataFrame:
    """Validate each pending payload and set its `status` to 'appended' or a rejection reason.

    Only the date and base are validated. Invalid rates are kept for the audit trail and
    filtered out in Silver.
    """
    header = extract(parse_document(F.col("payload")), HEADER_SCHEMA)
    status = (
        F.when(F.col("header").isNull(), "not_object")
        .when(F.col("fetch_date").isNull(), "bad_date")
        .when(F.col("base_currency").isNull(), "bad_base")
        .otherwise(APPENDED)
    )
    return (
        pending.withColumn("header", evaluate_once(header))
        .withColumns(snapshot_key(F.col("header")))
        .select("snapshot_seq", status.alias("status"), *SNAPSHOT_KEY, "payload")
    )


def accepted_snapshots(validated: DataFrame) -> DataFrame:
    """Return the snapshots that passed validation, with the payload as `raw_json`."""
    accepted = validated.filter(F.col("status") == APPENDED)
    return accepted.select(
        "snapshot_seq", *SNAPSHOT_KEY, F.col("payload").alias("raw_json")
    )
