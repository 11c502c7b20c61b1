"""Streams that maintain the serving tables: Gold, latest snapshots and conversion totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from fxstrata.functions.dates import utc_date
from fxstrata.functions.payloads import snapshot_rates, sorted_entries
from fxstrata.operators import conversions
from fxstrata.operators.bronze import drop_superseded_pulls
from fxstrata.operators.joins import fits_broadcast
from fxstrata.plans import refresh
from fxstrata.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PAIR,
    PULL_ORDER,
    STRING,
    TIMESTAMP,
    schema,
)
from fxstrata.sources.scratch import materialize
from fxstrata.sources.tables import KeyedTable
from fxstrata.store import RateStore
from fxstrata.streaming.runner import (
    deduplicate_stream,
    process_batches,
    publish_updates,
)


def start_gold_upkeep(
    store: RateStore, *, every: str | None = None, **source_options: str | int
) -> StreamingQuery:
    """Stream Bronze and merge each micro-batch into the materialized Gold table.

    Each merge writes the target state of its snapshots, so replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        latest_pulls_df = drop_superseded_pulls(batch_df, store.bronze.read())
        if store.gold.version():
            refresh.merge_into_gold(store, materialize(latest_pulls_df), tag)
        else:
            refresh.initialize_gold(store, latest_pulls_df)

    return process_batches(
        store, "gold", store.bronze.stream(**source_options), merge_batch, every
    )


def latest_board(store: RateStore) -> KeyedTable:
    """Return the table of each base currency's latest snapshot, valid rates and total pull count."""
    table_schema = schema(
        base_currency=STRING,
        fetch_date=DATE,
        id=BIGINT,
        inserted_at=TIMESTAMP,
        targets=ArrayType(STRING),
        rates=ArrayType(DOUBLE),
        pulls=BIGINT,
    )
    return store.table("latest_board", table_schema, ["base_currency"])


def start_latest_board(
    store: RateStore, *, every: str | None = None, **source_options: str | int
) -> StreamingQuery:
    """Stream Bronze and maintain the latest snapshot per base currency.

    A revision of the latest date replaces the stored row; revisions of older dates never do.
    """
    latest_pull = F.max(F.struct("fetch_date", *PULL_ORDER, "raw_json"))
    latest_df = (
        store.bronze.stream(**source_options)
        .groupBy("base_currency")
        .agg(latest_pull.alias("newest"), F.count("*").alias("pulls"))
        .withColumn("quotes", sorted_entries(snapshot_rates(F.col("newest.raw_json"))))
        .select(
            "base_currency",
            "newest.fetch_date",
            "newest.id",
            "newest.inserted_at",
            F.col("quotes.key").alias("targets"),
            F.col("quotes.value").alias("rates"),
            "pulls",
        )
    )
    return publish_updates(store, "board", latest_df, latest_board(store), every)


def conversion_totals(store: RateStore) -> KeyedTable:
    """Return the table of daily request counts, conversion counts and totals per currency pair."""
    table_schema = schema(
        request_date=DATE,
        base_currency=STRING,
        target_currency=STRING,
        requests=BIGINT,
        converted=BIGINT,
        converted_total=DOUBLE,
    )
    return store.table("conversion_totals", table_schema, conversions.TOTALS_KEY)


def start_conversion_totals(
    store: RateStore,
    requests_df: DataFrame,
    *,
    rates: Callable[[], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and price requests, then add them to the daily totals.

    `rates` is called for each batch to read the current Silver rates. By default, the stream
    refreshes the materialized Silver table itself and prices from it. If another job writes
    that table, pass `store.silver.read`.
    """
    totals_table = conversion_totals(store)
    get_rates = rates or (lambda: refresh.current_silver(store))

    def update_totals(batch_df: DataFrame, tag: str) -> None:
        if totals_table.find(tag):
            return
        rates_df = get_rates()
        pairs_df = batch_df.select(*PAIR).distinct()
        if fits_broadcast(pairs_df):
            rates_df = rates_df.join(F.broadcast(pairs_df), PAIR, "left_semi")
        batch_totals_df = conversions.daily_totals(
            conversions.price_requests(batch_df, rates_df)
        )
        min_request_date = batch_df.select(
            F.min(utc_date(F.col("requested_at")))
        ).scalar()
        stored_totals_df = totals_table.read().filter(
            F.col("request_date") >= min_request_date
        )
        totals_table.upsert(
            conversions.add_stored_totals(stored_totals_df, batch_totals_df), tag
        )

    with_target_df = conversions.filter_has_target(requests_df)
    deduplicated_df = deduplicate_stream(
        with_target_df, "request_id", conversions.interpret
    )
    return process_batches(store, "conversions", deduplicated_df, update_totals, every)
