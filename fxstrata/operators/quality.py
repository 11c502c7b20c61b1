"""Data quality checks for currency completeness. Issues are reported but never block a load."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.codes import coalesce_empty_codes
from fxstrata.functions.dates import is_weekday
from fxstrata.functions.payloads import (
    evaluate_once,
    is_valid_rate,
    rate_entries,
    parse_rate,
    valid_rates,
)
from fxstrata.operators.bronze import get_latest_pulls
from fxstrata.operators.settings import (
    backfill_dates,
    backfill_spans,
    with_expected_currencies,
)
from fxstrata.schemas import SNAPSHOT_KEY

QUALITY_METRIC_COLUMNS = [
    "rows_in_silver",
    "missing_currencies",
    "invalid_filtered_count",
]

_REPORT_COLUMNS = [
    *SNAPSHOT_KEY,
    "rows_in_silver",
    "expected_currencies",
    "missing_currencies",
    "invalid_filtered_count",
]


def with_codes(snapshots: DataFrame) -> DataFrame:
    """Replace `entries` with `quoted_codes` (all keys) and `valid_codes` (those kept in Silver)."""
    entries = F.col("entries")
    codes = {
        "quoted_codes": F.map_keys(entries),
        "valid_codes": F.map_keys(valid_rates(entries)),
    }
    return snapshots.withColumns(codes).drop("entries")


def quality_metrics() -> dict[str, Column]:
    """Build `QUALITY_METRIC_COLUMNS` from `expected_currencies` and the `with_codes` columns."""
    return {
        "rows_in_silver": F.size(coalesce_empty_codes(F.col("valid_codes"))).cast(
            "long"
        ),
        "missing_currencies": _missing_codes(),
        "invalid_filtered_count": F.size(invalid_rate_codes()).cast("long"),
    }


def invalid_rate_codes() -> Column:
    """Return the `missing_currencies` that were quoted with an invalid rate."""
    return F.array_intersect(
        _missing_codes(), coalesce_empty_codes(F.col("quoted_codes"))
    )


def validate_snapshot(
    bronze: DataFrame, date: dt.date | str, base: str, expected_codes: Iterable[str]
) -> DataFrame:
    """Return one row of quality metrics for `date` and `base`, even if no snapshot exists.

    `expected_codes` are upper-cased but not trimmed, and `base` is used as is. The date and
    base filters are both pushed down to the scan.
    """
    key = {"fetch_date": F.lit(date).cast("date"), "base_currency": F.lit(base)}
    pulls = bronze.filter(
        (bronze.fetch_date == key["fetch_date"]) & (bronze.base_currency == base)
    )
    actual = _stored_codes(pulls).agg(
        *(F.first(name).alias(name) for name in ("quoted_codes", "valid_codes"))
    )
    expected = F.lit(sorted({code.upper() for code in expected_codes})).cast(
        "array<string>"
    )
    snapshot = actual.withColumns(key | {"expected_currencies": expected})
    return snapshot.withColumns(quality_metrics()).select(_REPORT_COLUMNS)


def quality_report(
    bronze: DataFrame, settings: DataFrame, due_date: dt.date
) -> DataFrame:
    """Report quality metrics for every stored snapshot and each configured base on `due_date`."""
    due_keys = settings.select(F.lit(due_date).alias("fetch_date"), "base_currency")
    snapshots = _stored_codes(bronze).join(due_keys, SNAPSHOT_KEY, "full")
    return (
        with_expected_currencies(snapshots, settings)
        .withColumns(quality_metrics())
        .select(_REPORT_COLUMNS)
    )


def explode_missing_currencies(snapshots: DataFrame, settings: DataFrame) -> DataFrame:
    """Explode `with_codes` output into one row per missing `currency_code`, with its `reason`."""
    was_quoted = F.array_contains("quoted_codes", F.col("currency_code"))
    return (
        with_expected_currencies(snapshots, settings)
        .withColumn("currency_code", F.explode(_missing_codes()))
        .withColumn(
            "reason", F.when(was_quoted, "filtered_out").otherwise("not_returned")
        )
    )


def missing_currency_reasons(bronze: DataFrame, settings: DataFrame) -> DataFrame:
    """Report why expected currencies are missing from Silver: an invalid rate or none returned."""
    missing = explode_missing_currencies(_stored_codes(bronze), settings)
    return missing.select(*SNAPSHOT_KEY, "currency_code", "reason")


def find_dates_to_backfill(
    bronze: DataFrame, settings: DataFrame, run_date: dt.date
) -> DataFrame:
    """Find missing or incomplete weekday snapshots in each base's span and the quotes to request."""
    expected_dates = backfill_dates(backfill_spans(settings), run_date).filter(
        is_weekday(F.col("date"))
    )
    stored = _stored_codes(bronze).withColumnRenamed("fetch_date", "date")
    reason = (
        F.when(F.col("valid_codes").isNull(), "never_loaded")
        .when(F.size("valid_codes") == 0, "no_valid_rate")
        .when(F.size(_missing_codes()) > 0, "incomplete")
    )
    quotes = F.array_join(_missing_codes(), ",")
    return (
        expected_dates.join(stored, ["date", "base_currency"], "left")
        .select("base_currency", "date", reason.alias("reason"), quotes.alias("quotes"))
        .filter(F.col("reason").isNotNull())
    )


def dropped_rates(bronze: DataFrame) -> DataFrame:
    """Return entries of the latest pulls excluded from Silver, with the reason and raw value."""
    value = F.col("value")
    parsed_rate = F.col("number")
    reason = (
        F.when(F.is_variant_null(value), "null_rate")
        .when(parsed_rate == 0, "zero")
        .when(parsed_rate < 0, "negative")
        .otherwise("not_numeric")
    )
    entries = F.explode(rate_entries(F.col("raw_json"))).alias(
        "target_currency", "value"
    )
    return (
        get_latest_pulls(bronze)
        .select(*SNAPSHOT_KEY, "id", entries)
        .withColumn("number", evaluate_once(parse_rate(value)))
        .filter(parsed_rate.isNull() | ~is_valid_rate(parsed_rate))
        .select(
            *SNAPSHOT_KEY,
            "target_currency",
            "id",
            reason.alias("reason"),
            F.to_json(value).alias("raw_value"),
        )
    )


def _stored_codes(bronze: DataFrame) -> DataFrame:
    entries = rate_entries(F.col("raw_json")).alias("entries")
    return with_codes(get_latest_pulls(bronze).select(*SNAPSHOT_KEY, entries))


def _missing_codes() -> Column:
    return F.array_except(
        "expected_currencies", coalesce_empty_codes(F.col("valid_codes"))
    )
