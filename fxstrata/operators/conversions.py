"""Currency conversion requests. Rows that share a `request_id` are duplicates of one request."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BASE
from fxstrata.functions.codes import normalize_base_currency, upper_case
from fxstrata.functions.dates import utc_date
from fxstrata.operators.joins import as_of
from fxstrata.schemas import PAIR, RATE_KEY
from fxstrata.sources.scratch import materialize

TOTALS_KEY = ["request_date", *PAIR]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests and normalize the rest with `interpret`."""
    return interpret(requests.distinct())


def interpret(requests: DataFrame) -> DataFrame:
    """Upper-case the currency codes, without trimming them, and fill in the default base."""
    return requests.withColumns(
        {
            "base_currency": normalize_base_currency(F.col("base_currency")),
            "target_currency": upper_case(F.col("target_currency")),
            "amount": F.col("amount").cast("double"),
        }
    )


def filter_has_target(requests: DataFrame) -> DataFrame:
    """Keep the requests with a non-empty target currency."""
    return requests.filter(F.col("target_currency") != "")


def price_requests(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Join normalized requests to the rate as of their date and add `converted_amount`.

    Only direct quotes are used, never inverse or cross rates. Unmatched requests get nulls.
    """
    rates = silver.select(*PAIR, F.col("date").alias("rate_date"), "exchange_rate")
    priced = as_of(requests, rates, PAIR, "rate_date")
    return priced.withColumn(
        "converted_amount", F.col("amount") * F.col("exchange_rate")
    )


def price_with_fallback(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Price normalized requests with the first `method` that yields a rate; nulls if none does.

    The fallback order is quoted, same_currency, inverted, then via_usd, a cross rate from the USD
    quotes of both currencies. A cross rate takes the date of the older quote. Other pairs are
    looked up only for requests without a direct quote.
    """

    def build_candidate(method: str, date: Column, rate: Column) -> Column:
        fields = (
            F.lit(method).alias("method"),
            date.alias("rate_date"),
            rate.alias("exchange_rate"),
        )
        return F.when(rate.isNotNull(), F.struct(*fields))

    base = F.col("base_currency")
    target = F.col("target_currency")
    usd = F.lit(DEFAULT_BASE)
    rates = materialize(silver.select(*RATE_KEY, "exchange_rate"))
    direct = materialize(price_requests(requests, rates))
    is_quoted = F.isnotnull("exchange_rate")
    quotes = _join_quotes_as_of(
        direct.filter(~is_quoted),
        rates,
        back=(target, base),
        sold=(usd, base),
        bought=(usd, target),
    )
    inverse, usd_base, usd_target = map(F.col, ("back", "sold", "bought"))
    fallback = F.coalesce(
        build_candidate(
            "same_currency", F.lit(None).cast("date"), F.when(base == target, 1.0)
        ),
        build_candidate("inverted", inverse.date, 1 / inverse.rate),
        build_candidate(
            "via_usd",
            F.least(usd_base.date, usd_target.date),
            usd_target.rate / usd_base.rate,
        ),
    )
    converted = (F.col("amount") * F.col("chosen.exchange_rate")).alias(
        "converted_amount"
    )
    derived = quotes.withColumn("chosen", fallback).select(
        "request_id", *PAIR, "chosen.*", converted
    )
    quoted = direct.filter(is_quoted).withColumn("method", F.lit("quoted"))
    return quoted.select(derived.columns).union(derived)


def _join_quotes_as_of(
    requests: DataFrame, rates: DataFrame, **pairs: tuple[Column, Column]
) -> DataFrame:
    """Add the `date` and `rate` of each named pair to every request in a single as-of join."""

    def aggregate_leg(name: str) -> Column:
        date, rate = (
            F.max(F.when(F.col("leg") == name, F.col(field)))
            for field in ("date", "exchange_rate")
        )
        return F.struct(date.alias("date"), rate.alias("rate")).alias(name)

    legs = [
        F.struct(
            F.lit(name).alias("leg"),
            *(code.alias(key) for code, key in zip(pair, PAIR))
        )
        for name, pair in pairs.items()
    ]
    request = F.struct("request_id", *PAIR, "amount").alias("request")
    exploded = requests.select(request, "requested_date", F.inline(F.array(*legs)))
    joined = (
        as_of(exploded, rates, PAIR, "date")
        .groupBy("request")
        .agg(*map(aggregate_leg, pairs))
    )
    return joined.select("request.*", *pairs)


def daily_totals(priced: DataFrame) -> DataFrame:
    """Count requests and conversions and sum converted amounts per pair and UTC request date."""
    return priced.groupBy(
        utc_date(F.col("requested_at")).alias("request_date"), *PAIR
    ).agg(
        F.count("*").alias("requests"),
        F.count("converted_amount").alias("converted"),
        F.sum("converted_amount").alias("converted_total"),
    )


def add_stored_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the matching `stored` totals to each row of the `incoming` daily totals."""
    measures = [name for name in incoming.columns if name not in TOTALS_KEY]

    def accumulate(name: str) -> Column:
        new, old = F.col(name), F.col("so_far")[name]
        return F.coalesce(new + old, new, old).alias(name)

    prior = stored.select(*TOTALS_KEY, F.struct(*measures).alias("so_far"))
    return incoming.join(prior, TOTALS_KEY, "left").select(
        *TOTALS_KEY, *map(accumulate, measures)
    )


def pricing_coverage(
    priced: DataFrame, run_date: dt.date, stale_after_days: int = 7
) -> DataFrame:
    """Count requests with a missing or stale rate per pair, to identify what needs a backfill.

    Rate age is relative to the requested date, or to `run_date` for latest or future-dated
    requests. `backfill_from` is the last weekday on or before the earliest affected date.
    """
    as_of_date = F.least("requested_date", F.lit(run_date))
    age_days = F.datediff(as_of_date, "rate_date")
    is_unpriced = F.col("rate_date").isNull()
    is_stale = age_days > stale_after_days
    trading_day = F.date_sub(
        as_of_date, F.greatest(F.weekday(as_of_date) - 4, F.lit(0))
    )
    return priced.groupBy(*PAIR).agg(
        F.count("*").alias("requests"),
        F.count_if(is_unpriced).alias("unpriced"),
        F.count_if(is_stale).alias("stale"),
        F.max(age_days).alias("max_age_days"),
        F.min(F.when(is_unpriced | is_stale, trading_day)).alias("backfill_from"),
    )


def top_pairs(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the pairs that account for at least `min_share` of normalized requests with a target.

    Deduplication already shuffles all requests. Exact counts with map-side aggregation add
    little to that cost, so no approximate sketch is used.
    """
    counts = (
        filter_has_target(requests).groupBy(*PAIR).agg(F.count("*").alias("requests"))
    )
    total = counts.select(F.sum("requests")).scalar()
    return counts.filter(F.col("requests") / total >= min_share)
