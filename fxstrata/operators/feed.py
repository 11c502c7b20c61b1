"""Landed rate feed responses. Each body is a JSON array with one element per quote.

Rows that share an `arrival_seq` are duplicate deliveries of the same response.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.dates import is_weekday
from fxstrata.functions.payloads import (
    JSON_TEXT,
    evaluate_once,
    extract,
    json_number,
    parse_document,
    rate_differences,
    snapshot_json,
    snapshot_rates,
    sorted_entries,
    valid_rates,
)
from fxstrata.operators.bronze import HEADER_SCHEMA, snapshot_key, get_latest_pulls
from fxstrata.operators.joins import as_of
from fxstrata.operators.ordering import latest_rows, scan, split_hot_keys, sum_before
from fxstrata.operators.settings import expected_currencies
from fxstrata.schemas import SNAPSHOT_KEY

USABLE = "usable"
FAILED = "failed"
MALFORMED = "malformed"
REQUEST_KEY = ["requested_base", "requested_date"]

_QUOTES_SCHEMA = f"array<struct<quote: {JSON_TEXT}, rate: variant>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response row, adding `status`, `fetch_date`, `base_currency` and `quotes`.

    Status precedence is failed, malformed, bad_date, bad_base, then usable.
    The date and base are read from the first array element only.
    """
    document = F.col("document")
    quotes = F.col("quotes")
    parsed_columns = {
        "header": extract(document, HEADER_SCHEMA, "[0]"),
        "quotes": extract(document, _QUOTES_SCHEMA).cast(
            "array<struct<quote: string, rate: variant>>"
        ),
    }
    is_well_formed = (F.size(quotes) > 0) & F.forall(
        quotes, lambda element: element.quote.isNotNull() & element.rate.isNotNull()
    )
    status = (
        F.when(F.col("error").isNotNull(), FAILED)
        .when(quotes.isNull() | ~is_well_formed, MALFORMED)
        .when(F.col("fetch_date").isNull(), "bad_date")
        .when(F.col("base_currency").isNull(), "bad_base")
        .otherwise(USABLE)
    )
    return (
        responses.withColumn("document", parse_document(F.col("body")))
        .withColumns(parsed_columns)
        .withColumns(snapshot_key(F.col("header")))
        .withColumn(
            "verdict", evaluate_once(F.struct(status.alias("status"), *SNAPSHOT_KEY))
        )
        .select(*responses.columns, "verdict.*", quotes)
    )


def with_entries(parsed: DataFrame) -> DataFrame:
    """Convert the `quotes` of usable responses to `entries`, a map of code to last raw value."""
    quotes = F.col("quotes")
    codes = F.col("quotes.quote")
    unique_codes = F.array_distinct(codes)
    last_per_code = F.transform(
        unique_codes,
        lambda code: quotes[F.size(quotes) - F.array_position(F.reverse(codes), code)],
    )
    deduplicated = F.when(F.size(unique_codes) == F.size(codes), quotes).otherwise(
        last_per_code
    )
    entries = F.when(is_usable(), F.map_from_entries(deduplicated))
    return parsed.withColumn("entries", entries).drop("quotes")


def is_usable() -> Column:
    """Return a predicate matching parsed responses that yield a snapshot."""
    return F.col("status") == USABLE


def usable_responses(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those that yield a snapshot."""
    return parse_responses(responses).filter(is_usable())


def as_snapshot() -> Column:
    """Serialize a response with `entries` to a Bronze JSON document; null if it is unusable."""
    document = snapshot_json(
        F.col("fetch_date"), F.col("base_currency"), F.col("entries")
    )
    return F.when(is_usable(), document)


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its status and, if usable, its snapshot."""
    parsed = with_entries(parse_responses(deduplicate_responses(responses)))
    return parsed.withColumn("numbers", sorted_entries(_numeric_quotes())).select(
        "arrival_seq",
        "status",
        *(F.when(is_usable(), F.col(name)).alias(name) for name in SNAPSHOT_KEY),
        F.col("numbers.key").alias("quotes"),
        F.col("numbers.value").alias("rates"),
        as_snapshot().alias("raw_json"),
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the most recently received row for each `arrival_seq`."""
    return latest_rows(responses, ["arrival_seq"], ["received_at"])


def published_snapshots(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per date and base, across polls and dated requests."""
    return with_entries(
        latest_rows(usable_responses(responses), SNAPSHOT_KEY, ["arrival_seq"])
    )


def latest_quotes(responses: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each configured base's latest quotes, limited to its expected codes if it has any."""
    usable = usable_responses(responses)
    latest = with_entries(
        latest_rows(usable, ["base_currency"], ["fetch_date", "arrival_seq"])
    )
    expected = F.col("expected_currencies")
    return (
        latest.join(expected_currencies(settings), "base_currency")
        .select("*", F.explode(_numeric_quotes()).alias("quote", "rate"))
        .filter((F.size(expected) == 0) | F.array_contains(expected, F.col("quote")))
        .select(
            "base_currency",
            "quote",
            F.col("fetch_date").alias("date"),
            "rate",
            "arrival_seq",
        )
    )


def get_quotes_as_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Look up each normalized request's rate in the latest snapshot on or before its date.

    Quotes missing from that snapshot are not forward-filled from earlier ones.
    """
    snapshots = published_snapshots(responses).select(
        "base_currency",
        F.col("fetch_date").alias("actual_date"),
        "arrival_seq",
        _numeric_quotes().alias("numbers"),
    )
    return as_of(requests, snapshots, ["base_currency"], "actual_date").select(
        "request_id",
        "base_currency",
        "requested_date",
        "actual_date",
        "arrival_seq",
        F.try_element_at("numbers", "target_currency").alias("rate"),
    )


def reconcile_with_silver(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the rates that differ between the feed and Silver, for snapshots present in both."""
    feed = published_snapshots(responses).select(*SNAPSHOT_KEY, "entries")
    differences = rate_differences(
        snapshot_rates(F.col("raw_json")), valid_rates(F.col("entries"))
    )
    mismatch_type = (
        F.when(F.col("old_rate").isNull(), "only_in_feed")
        .when(F.col("new_rate").isNull(), "only_in_silver")
        .otherwise("different")
    )
    return (
        feed.join(get_latest_pulls(bronze), SNAPSHOT_KEY)
        .select(*SNAPSHOT_KEY, F.inline(differences))
        .select(
            F.col("fetch_date").alias("date"),
            "base_currency",
            "target_currency",
            mismatch_type.alias("finding"),
            F.col("old_rate").alias("silver_rate"),
            F.col("new_rate").alias("feed_rate"),
        )
    )


def inferred_holidays(responses: DataFrame) -> DataFrame:
    """Find weekdays for which any base returned an earlier date; `market_wide` if most did."""
    weekday_responses = usable_responses(
        responses.filter(is_weekday(F.col("requested_date")))
    )
    is_closed = F.col("fetch_date") < F.col("requested_date")
    return (
        latest_rows(weekday_responses, REQUEST_KEY, ["arrival_seq"])
        .groupBy(F.col("requested_date").alias("date"))
        .agg(
            F.count("*").alias("bases_answered"),
            F.count_if(is_closed).alias("bases_closed"),
        )
        .filter(F.col("bases_closed") > 0)
        .withColumn("market_wide", F.col("bases_closed") * 2 > F.col("bases_answered"))
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find each base's runs of consecutive unusable responses and their recovery times."""
    keys = ["requested_base"]
    order_by = ["received_at", "arrival_seq"]

    def parse_statuses(df: DataFrame) -> DataFrame:
        return parse_responses(df).select(*keys, *order_by, "status")

    # Gaps and islands: an outage and the success that ends it share a count of prior successes.
    with_success_counts = scan(
        split_hot_keys(responses, keys, order_by, parse_statuses).distinct(),
        keys,
        order_by,
        successes=sum_before(is_usable().cast("long")),
    )
    runs = with_success_counts.groupBy(*keys, "successes").agg(
        F.min(F.struct(*order_by)).alias("first"),
        F.count_if(~is_usable()).alias("responses"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.max(F.when(is_usable(), F.col("received_at"))).alias("recovered_at"),
    )
    return runs.filter(F.col("responses") > 0).select(
        F.col("first.arrival_seq").alias("first_arrival_seq"),
        F.col("requested_base").alias("base_currency"),
        F.col("first.received_at").alias("started_at"),
        "responses",
        "failed",
        "recovered_at",
    )


def _numeric_quotes() -> Column:
    return F.transform_values("entries", lambda _, value: json_number(value))
