"""Bitemporal rate history: the date a rate applies to and the time it was ingested."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.dates import utc_date
from fxstrata.functions.payloads import (
    coalesce_empty_rates,
    rate_differences,
    snapshot_rates,
)
from fxstrata.functions.series import percent_change
from fxstrata.operators.joins import as_of, fits_broadcast, lookup
from fxstrata.operators.ordering import (
    first_after,
    max_after,
    last_before,
    latest_rows,
    lead_non_null,
    scan,
    split_hot_keys,
    repartition_for_window,
    sum_before,
)
from fxstrata.schemas import PAIR, PULL_ORDER, RATE_KEY, SNAPSHOT_KEY
from fxstrata.sources.scratch import materialize

# Requests and pulls share one timeline. On timestamp ties, pulls sort first.
_EVENT_ORDER = ["moment", "is_request", "id"]

_MONTH_COLUMNS = ["month", "first_seen", "final", "newer", "toggles"]


def rate_changes(bronze: DataFrame) -> DataFrame:
    """Return one row per pull and target whose valid rate differs from the previous pull's.

    `old_rate` is null for inserts and `new_rate` is null for deletes.
    """

    def parse_pulls(df: DataFrame) -> DataFrame:
        rates = snapshot_rates(F.col("raw_json")).alias("rates")
        return df.select(
            F.col("fetch_date").alias("date"), "base_currency", *PULL_ORDER, rates
        )

    keys = ["date", "base_currency"]
    pulls = repartition_for_window(
        split_hot_keys(bronze, SNAPSHOT_KEY, PULL_ORDER, parse_pulls), keys
    )
    with_previous = scan(pulls, keys, PULL_ORDER, before=last_before(F.col("rates")))
    differences = rate_differences(
        coalesce_empty_rates(F.col("before")), F.col("rates")
    )
    return with_previous.select("*", F.inline(differences)).drop("before", "rates")


def rate_versions(bronze: DataFrame) -> DataFrame:
    """Return each rate's SCD Type 2 history, versioned from 1. `valid_to` is null if current."""
    starts_version = F.col("new_rate").isNotNull()
    changes = scan(
        rate_changes(bronze),
        RATE_KEY,
        PULL_ORDER,
        earlier_versions=sum_before(starts_version.cast("long")),
        valid_to=lead_non_null(F.col("inserted_at")),
    )
    return changes.filter(starts_version).select(
        *RATE_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        F.col("new_rate").alias("exchange_rate"),
        F.col("inserted_at").alias("valid_from"),
        "valid_to",
    )


def revision_impact(bronze: DataFrame) -> DataFrame:
    """Count revised and withdrawn rates and measure revision size per base and month.

    The time taken to reach a final value shows how long a new rate should be considered provisional.
    """
    rates = (
        rate_versions(bronze)
        .groupBy(*RATE_KEY)
        .agg(
            F.min_by("exchange_rate", "version").alias("first_rate"),
            F.max(F.when(F.col("valid_to").isNull(), F.col("exchange_rate"))).alias(
                "final_rate"
            ),
            F.min("valid_from").alias("first_served"),
            F.max(F.coalesce("valid_to", "valid_from")).alias("last_changed"),
        )
    )
    first_rate = F.col("first_rate")
    final_rate = F.col("final_rate")
    revision_pct = F.when(
        first_rate != final_rate, F.abs(percent_change(final_rate, first_rate))
    )
    seconds_to_settle = F.unix_seconds("last_changed") - F.unix_seconds("first_served")
    return rates.groupBy(
        "base_currency", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("rates"),
        F.count(revision_pct).alias("revised"),
        F.count_if(final_rate.isNull()).alias("withdrawn"),
        F.avg(revision_pct).alias("mean_revision_pct"),
        F.max(revision_pct).alias("max_revision_pct"),
        F.max(seconds_to_settle).alias("max_seconds_to_settle"),
    )


def restated_conversions(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the cleaned requests priced at a rate that was later revised or withdrawn."""
    change_history = scan(
        rate_changes(bronze),
        RATE_KEY,
        PULL_ORDER,
        valid_to=first_after(F.col("inserted_at")),
        last_change=max_after(F.struct(*PULL_ORDER, "new_rate")),
    )
    current_rate = F.col("last_change.new_rate").alias("current_rate")
    changes = materialize(
        change_history.select(
            *RATE_KEY, *PULL_ORDER, "old_rate", "new_rate", "valid_to", current_rate
        )
    )
    changes = changes.withColumn("month", F.trunc("date", "month"))
    candidates = _join_candidate_months(requests, changes)
    keys = [*PAIR, "month"]
    event_count = (F.count("*") + F.max("toggles")).alias("count")
    counts = materialize(candidates.groupBy(*keys).agg(event_count))
    months = counts.select(keys)
    months = (
        F.broadcast(months) if fits_broadcast(months) else months.hint("shuffle_hash")
    )
    relevant_changes = changes.filter(_is_insert_or_delete() | _is_outdated()).join(
        months, keys, "left_semi"
    )
    changes = materialize(
        relevant_changes.withColumn("is_outdated", _is_outdated()), apart="is_outdated"
    )
    served_requests = materialize(_resolve_served_dates(candidates, changes, counts))
    return _filter_restated_requests(
        served_requests, changes.filter("is_outdated")
    ).select(
        F.col("id").alias("request_id"),
        F.col("date").alias("rate_date"),
        "served_rate",
        "current_rate",
        (F.col("amount") * F.col("served_rate")).alias("served_amount"),
        (F.col("amount") * F.col("current_rate")).alias("current_amount"),
    )


def _resolve_served_dates(
    candidates: DataFrame, changes: DataFrame, counts: DataFrame
) -> DataFrame:
    """Resolve each request to the latest eligible `date` that had a rate at request time.

    A bitmask tracks which days of a month have a rate. An insert adds the day's bit and a
    delete subtracts it, so a running sum gives the mask as of any request.
    `counts` holds the total number of inserts, deletes and requests per pair and month.
    """
    keys = [*PAIR, "month"]
    day_bit = _power_of_two(F.dayofmonth("date") - 1)
    mask_deltas = changes.filter(_is_insert_or_delete()).select(
        *keys,
        *_pull_event_columns(),
        F.when(F.col("old_rate").isNull(), day_bit).otherwise(-day_bit).alias("step"),
    )
    request_events = candidates.select(
        *keys, *_request_event_columns(), "amount", "days_allowed"
    )
    timeline = mask_deltas.unionByName(request_events, allowMissingColumns=True)
    split_timeline = split_hot_keys(timeline, keys, _EVENT_ORDER, counts=counts)
    masks = scan(split_timeline, keys, _EVENT_ORDER, mask=sum_before(F.col("step")))
    eligible_mask = F.col("mask").bitwiseAND(_power_of_two(F.col("days_allowed")) - 1)
    latest_date = F.date_add("month", F.length(F.bin(eligible_mask)) - 1)
    return (
        masks.filter(F.col("is_request") & (eligible_mask > 0))
        .groupBy(*PAIR, *_EVENT_ORDER, "amount")
        .agg(F.max(latest_date).alias("date"))
    )


def _join_candidate_months(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each request to the months that could contain its rate, usually just one.

    An as-of join finds the two latest months. Older months are searched only if neither has an
    eligible rate that was already final at request time. A request is dropped if no rate in those
    or earlier months was superseded after it, since it cannot have been restated.
    """
    date_limit = F.col("limit")
    requested_at = F.col("requested_at")

    def is_available(final_rate: Column) -> Column:
        within_limit = date_limit.isNull() | (date_limit >= final_rate["date"])
        return F.coalesce(
            within_limit & (requested_at >= final_rate["inserted_at"]), F.lit(False)
        )

    # Months before a pair's first outdated rate cannot produce restatements.
    months = materialize(_quoted_months(changes).filter(F.isnotnull("until")))
    month_lookup = latest_rows(months, [*PAIR, "opens"], ["month"]).drop(
        *_MONTH_COLUMNS
    )
    bounded_requests = requests.withColumn("limit", F.col("requested_date")).withColumn(
        "requested_date", F.least(date_limit, utc_date(requested_at))
    )
    may_be_restated = (requested_at >= F.col("since")) & (requested_at < F.col("until"))
    matched = materialize(
        as_of(bounded_requests, month_lookup, PAIR, "opens").filter(may_be_restated)
    )

    recent_candidates = matched.select("*", F.inline("recent"))
    unresolved = matched.filter(~F.exists("recent.final", is_available))
    older_candidates = lookup(
        unresolved, months.select(*PAIR, *_MONTH_COLUMNS), PAIR, "inner"
    )
    return (
        recent_candidates.unionByName(
            older_candidates.filter(F.col("month") < F.col("recent")[0]["month"])
        )
        .withColumn(
            "days_allowed", F.least(F.datediff(date_limit, "month") + 1, F.lit(31))
        )
        .filter((F.col("days_allowed") > 0) & (requested_at >= F.col("first_seen")))
        .filter(~is_available(F.col("newer")))
    )


def _quoted_months(changes: DataFrame) -> DataFrame:
    """Summarize each pair by month, with its first `final` rate and the next month's as `newer`.

    A request dated or made before `opens` cannot match a rate in this month or later. A request
    made before `since` cannot match a rate in this month or earlier, and none of those rates was
    superseded after `until`.
    """
    is_final = F.col("new_rate").isNotNull() & F.col("valid_to").isNull()
    final_date = F.when(is_final, F.col("date"))
    # Avoid min() on a struct, which would force a sort-based aggregation of all changes.
    first_final = F.struct(
        F.min(final_date).alias("date"),
        F.min_by("inserted_at", final_date).alias("inserted_at"),
    )
    asc_window, desc_window = (
        Window.partitionBy(*PAIR).orderBy(direction("month"))
        for direction in (F.asc, F.desc)
    )
    return (
        changes.groupBy(*PAIR, "month")
        .agg(
            F.min("inserted_at").alias("first_seen"),
            F.when(F.min(final_date).isNotNull(), first_final).alias("final"),
            F.max(F.when(_is_outdated(), F.col("valid_to"))).alias("until"),
            F.count_if(_is_insert_or_delete()).alias("toggles"),
        )
        .withColumn("newer", F.lead("final").over(asc_window))
        .withColumns(
            {
                "recent": F.collect_list(F.struct(*_MONTH_COLUMNS)).over(
                    asc_window.rowsBetween(-1, 0)
                ),
                "since": F.min("first_seen").over(asc_window),
                "until": F.max("until").over(asc_window),
                "opens": F.min(F.least("month", utc_date(F.col("first_seen")))).over(
                    desc_window
                ),
            }
        )
    )


def _filter_restated_requests(
    served_requests: DataFrame, outdated_rates: DataFrame
) -> DataFrame:
    """Return requests whose `served_rate` differs from the `current_rate` for the same date."""
    version = F.struct(
        F.col("new_rate").alias("served_rate"), "current_rate", "valid_to"
    )
    versions = outdated_rates.select(
        *RATE_KEY, *_pull_event_columns(), version.alias("version")
    )
    timeline = versions.unionByName(served_requests, allowMissingColumns=True)
    with_version = scan(
        split_hot_keys(timeline, RATE_KEY, _EVENT_ORDER),
        RATE_KEY,
        _EVENT_ORDER,
        version=last_before(F.col("version")),
    )
    is_restated = F.col("is_request") & (F.col("moment") < F.col("version.valid_to"))
    return with_version.filter(is_restated).select("*", "version.*")


def _is_insert_or_delete() -> Column:
    return F.col("old_rate").isNull() | F.col("new_rate").isNull()


def _is_outdated() -> Column:
    rate = F.col("new_rate")
    return (
        rate.isNotNull()
        & F.isnotnull("valid_to")
        & ~rate.eqNullSafe(F.col("current_rate"))
    )


def _pull_event_columns() -> list[Column]:
    return [
        F.col("inserted_at").alias("moment"),
        F.lit(False).alias("is_request"),
        F.col("id"),
    ]


def _request_event_columns() -> list[Column]:
    return [
        F.col("requested_at").alias("moment"),
        F.lit(True).alias("is_request"),
        F.col("request_id").alias("id"),
    ]


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
