"""Silver layer: valid rates from the latest pull for each date and base.

Pulls are deduplicated before their rates are validated. A rate that is missing or invalid in a
revision is therefore deleted, with no fallback to an older pull.
"""

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.payloads import (
    evaluate_once,
    is_valid_rate,
    rate_entries,
    parse_rate,
    snapshot_rates,
)
from fxstrata.operators.bronze import get_latest_pulls
from fxstrata.schemas import RATE_KEY

# The `change_type` for a row where only the load timestamp changes.
RELOAD = "reload"


def cleaned_rates(bronze: DataFrame) -> DataFrame:
    """Return one typed, positive rate per date, base and target."""
    return explode_rates(get_latest_pulls(bronze))


def explode_rates(pulls: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each pull into one Silver row per valid rate, passing through `extra_columns`."""
    entries = pulls.select(
        F.col("fetch_date").alias("date"),
        "base_currency",
        F.explode(rate_entries(F.col("raw_json"))).alias(
            "target_currency", "exchange_rate"
        ),
        F.col("inserted_at").alias("load_timestamp"),
        *extra_columns,
    )
    rate = F.col("exchange_rate")
    parsed = entries.withColumn("exchange_rate", evaluate_once(parse_rate(rate)))
    return parsed.filter(is_valid_rate(rate))


def cleaned_snapshots(bronze: DataFrame) -> DataFrame:
    """Return Silver as one row per date and base, with a `rates` map from target to rate.

    This layout avoids a shuffle for calculations across targets in the same snapshot.
    """
    snapshots = get_latest_pulls(bronze).select(
        F.col("fetch_date").alias("date"),
        "base_currency",
        evaluate_once(snapshot_rates(F.col("raw_json"))).alias("rates"),
    )
    return snapshots.filter(F.size("rates") > 0)


def rate_filter(
    target_currency: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> Column:
    """Build a predicate for Silver or Gold rows. Bounds are inclusive; empty arguments are ignored.

    The target is upper-cased but stored codes are not.
    """
    condition = F.lit(True)
    if target_currency:
        condition &= F.col("target_currency") == target_currency.upper()
    if start_date:
        condition &= F.col("date") >= F.lit(start_date).cast("date")
    if end_date:
        condition &= F.col("date") <= F.lit(end_date).cast("date")
    return condition


def find_rates(
    silver: DataFrame,
    date: dt.date | str | None = None,
    target_currency: str | None = None,
) -> DataFrame:
    """Filter Silver by optional date and target. The date is pushed down to the Bronze scan."""
    return silver.filter(rate_filter(target_currency, date, date))


def run_lookups(rates: DataFrame, lookups: Mapping[str, Mapping]) -> DataFrame:
    """Apply named sets of `rate_filter` arguments in one pass, with a row per `lookup` and match."""
    filters = {name: rate_filter(**arguments) for name, arguments in lookups.items()}
    names = F.array(*(F.when(condition, name) for name, condition in filters.items()))
    matched = rates.filter(reduce(or_, filters.values()))
    return matched.select(F.explode(names).alias("lookup"), "*").filter(
        F.col("lookup").isNotNull()
    )


def change_type(old: Column, new: Column) -> Column:
    """Classify a change as 'insert', 'delete' or 'update' based on which value, if any, is null."""
    return (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )


def replaced_snapshot_keys(pulls: DataFrame) -> DataFrame:
    """Return the `date` and `base_currency` of each pull."""
    return pulls.select(F.col("fetch_date").alias("date"), "base_currency")


def replaced_date_range(
    pulls: DataFrame, margin_days: int = 0
) -> tuple[dt.date, dt.date]:
    """Return the date range of `pulls` padded by `margin_days`, or an inverted range if empty."""
    min_date, max_date = pulls.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    if min_date is None:
        return dt.date.max, dt.date.min
    margin = dt.timedelta(days=margin_days)
    return (
        max(min_date, dt.date.min + margin) - margin,
        min(max_date, dt.date.max - margin) + margin,
    )


def compute_silver_changes(existing: DataFrame, latest_pulls: DataFrame) -> DataFrame:
    """Compute the changes to merge into Silver when `latest_pulls` replace their snapshots."""
    superseded = existing.join(
        replaced_snapshot_keys(latest_pulls), ["date", "base_currency"], "left_semi"
    )
    old_rates = superseded.select(*RATE_KEY, F.col("exchange_rate").alias("old_rate"))
    old_rate = F.col("old_rate")
    new_rate = F.col("exchange_rate")
    operation = F.when(old_rate == new_rate, RELOAD).otherwise(
        change_type(old_rate, new_rate)
    )
    return (
        explode_rates(latest_pulls)
        .join(old_rates, RATE_KEY, "full")
        .withColumn("change_type", operation)
    )
