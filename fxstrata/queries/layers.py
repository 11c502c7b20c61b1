"""Builds, incremental refreshes and rate lookups for the Silver and Gold layers."""

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.operators import bronze, gold, silver
from fxstrata.plans import append, catalog, refresh
from fxstrata.queries.common import (
    AS_OF,
    read_bronze,
    read_dimensions,
    create_empty_store,
    read_silver,
    create_seeded_store,
    tables,
)
from fxstrata.sources.dataset import Dataset
from fxstrata.sources.scratch import ScratchTable, scratch_folder
from fxstrata.store import TABLES, VIEWS

# Default lookups, given as keyword arguments for `silver.rate_filter`.
SILVER_LOOKUPS = {
    "both": {
        "target_currency": "eur",
        "start_date": "2024-01-26",
        "end_date": "2024-01-26",
    },
    "date_only": {
        "target_currency": "",
        "start_date": "2024-01-26",
        "end_date": "2024-01-26",
    },
    "target_only": {"target_currency": "Gbp"},
}
GOLD_LOOKUPS = {
    "closed": {
        "target_currency": "eur",
        "start_date": "2023-12-01",
        "end_date": "2024-01-15",
    },
    "since": {"target_currency": "", "start_date": "2024-01-25"},
    "until": {"target_currency": "Uzs", "end_date": "2023-11-30"},
}

_LATEST_GOLD_SQL = """
SELECT :stage AS stage, date, base_currency, target_currency, exchange_rate, rate_change_pct,
    seven_day_avg, target_currency_name, is_weekday
FROM IDENTIFIER(:namespace || '.aggregated_rates')
WHERE date = (SELECT max(date) FROM IDENTIFIER(:namespace || '.cleaned_rates'))
"""


def silver_cleaned_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rates from each snapshot's latest pull and create the `cleaned_rates` view."""
    rates = read_silver(spark, data_dir)
    rates.createOrReplaceTempView("cleaned_rates")
    return rates


def gold_aggregated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize rates with metrics and attributes, and create the `aggregated_rates` view."""
    rates = refresh.rebuild_gold(create_seeded_store(spark, data_dir))
    rates.createOrReplaceTempView("aggregated_rates")
    return rates


def latest_rates_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's rate, change and average on the latest date, ordered by target."""
    return gold.latest_summary(
        read_bronze(spark, data_dir), *read_dimensions(spark, data_dir)
    )


def latest_rate_per_pair(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return the latest rate and its age for each pair, including stale pairs."""
    return gold.latest_with_age(read_silver(spark, data_dir), as_of.date())


def silver_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Mapping] = SILVER_LOOKUPS
) -> DataFrame:
    """Run named Silver lookups, each with optional date and target filters."""
    return silver.run_lookups(read_silver(spark, data_dir), lookups)


def gold_range_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Mapping] = GOLD_LOOKUPS
) -> DataFrame:
    """Run named Gold lookups with optional target and date range filters, ordered by date."""
    rates = read_silver(spark, data_dir)
    return gold.run_range_lookups(rates, *read_dimensions(spark, data_dir), lookups)


def gold_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2024, 1, 10, tzinfo=dt.UTC),
) -> DataFrame:
    """Return point-in-time rates and metrics, using only data loaded by `as_of`."""
    bronze_as_of = bronze.filter_as_of(read_bronze(spark, data_dir), as_of)
    return gold.with_metrics(silver.cleaned_rates(bronze_as_of))


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Materialize Silver, merge the pending corrections and return the changed rates."""
    store = create_seeded_store(spark, data_dir)
    refresh.rebuild_silver(store)
    append.append_snapshots(store, *tables(spark, data_dir, "pending_snapshots"), as_of)
    return refresh.refresh_silver(store)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Materialize Gold, merge the pending corrections and return all affected rows."""
    store = create_seeded_store(spark, data_dir)
    refresh.rebuild_gold(store)
    append.append_snapshots(store, *tables(spark, data_dir, "pending_snapshots"), as_of)
    return refresh.refresh_gold(store)


def store_init_and_views(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Count the rows in each store table and view after initialization, import and append."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark).initialize()
    stages = {"rows_empty": _union_relation_names(spark)}
    append.import_dataset(store, dataset)
    store.initialize()
    stages["rows_loaded"] = _union_relation_names(spark)
    append.append_snapshots(store, dataset.read("pending_snapshots"), as_of)
    stages["rows_after_append"] = _union_relation_names(spark)

    df = spark.range(1).select(F.explode(F.lit([*TABLES, *VIEWS])).alias("relation"))
    for stage, stage_df in stages.items():
        df = df.unionByName(
            stage_df.withColumn(stage, F.lit(True)), allowMissingColumns=True
        )
    kind = (
        F.when(F.col("relation").isin(*VIEWS), "view").otherwise("table").alias("kind")
    )
    return df.groupBy("relation").agg(
        kind, *(F.count(stage).alias(stage) for stage in stages)
    )


def lasting_sql_names(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Query the latest Gold rows via the catalog in new sessions, before and after an append."""
    store = create_seeded_store(spark, data_dir)
    namespace = f"rates_{uuid.uuid4().hex}"

    def query_in_new_session(stage: str) -> DataFrame:
        result = spark.newSession().sql(
            _LATEST_GOLD_SQL, {"stage": stage, "namespace": namespace}
        )
        return ScratchTable(result, reader=spark).rows

    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION '{scratch_folder(spark, 'namespace')}'"
    )
    try:
        catalog.register_in_catalog(store, namespace)
        before = query_in_new_session("before")
        append.append_snapshots(
            store, *tables(spark, data_dir, "pending_snapshots"), as_of
        )
        return before.union(query_in_new_session("after"))
    finally:
        # The temporary store is deleted on application exit, so drop its catalog entries too.
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def _union_relation_names(spark: SparkSession) -> DataFrame:
    """Return the relation name for every row. Names resolve eagerly, excluding later writes."""
    dfs = (
        spark.table(name).select(F.lit(name).alias("relation"))
        for name in TABLES + VIEWS
    )
    return reduce(DataFrame.unionByName, dfs)
