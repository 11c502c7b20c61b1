"""Currency and calendar dimensions, and the feed's currency catalogue."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.defaults import SEED_CURRENCIES
from fxstrata.functions.dates import is_weekday
from fxstrata.functions.payloads import JSON_TEXT, extract, parse_document
from fxstrata.operators.ordering import latest_rows
from fxstrata.schemas import CURRENCY_METADATA, DIM_CURRENCIES


def seed_metadata(spark: SparkSession) -> DataFrame:
    """Create metadata entries for the default base and target currencies."""
    entries = [
        (entry_seq, *currency) for entry_seq, currency in enumerate(SEED_CURRENCIES)
    ]
    return spark.createDataFrame(entries, CURRENCY_METADATA)


def merge_currencies(stored: DataFrame, metadata: DataFrame) -> DataFrame:
    """Upsert the latest entry per code into the dimension, skipping those with a null code or name.

    An entry overwrites the whole row, including with nulls.
    """
    valid = metadata.dropna(subset=["currency_code", "name"])
    updates = latest_rows(valid, ["currency_code"], ["entry_seq"]).select(
        *DIM_CURRENCIES.names
    )
    return stored.join(updates, "currency_code", "left_anti").unionByName(updates)


def currency_catalogue(list_pages: DataFrame) -> DataFrame:
    """Return each listed code with its latest name, ignoring empty or non-string names."""
    names = extract(parse_document(F.col("body")), f"map<string, {JSON_TEXT}>")
    return (
        list_pages.select(
            "list_seq", "received_at", F.explode(names).alias("currency_code", "name")
        )
        .filter(F.length("name") > 0)
        .groupBy("currency_code")
        .agg(
            F.max_by(F.col("name").cast("string"), "list_seq").alias("name"),
            F.count("*").alias("lists"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def fallback_currencies(stored: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Build name-only dimension rows for the listed codes that are missing from `stored`."""
    null_str = F.lit(None).cast("string")
    missing = currency_catalogue(list_pages).join(stored, "currency_code", "left_anti")
    return missing.select(
        "currency_code", "name", null_str.alias("symbol"), null_str.alias("country")
    )


def calendar(spark: SparkSession, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Build one calendar row per date in the inclusive range; empty if the range is reversed."""
    date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(
        max((end_date - start_date).days + 1, 0), numPartitions=1
    ).select(
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.weekday(date).alias("day_of_week"),
        is_weekday(date).cast("int").alias("is_weekday"),
    )


def find_missing_dimension_keys(
    silver: DataFrame, currencies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Find the target codes and dates missing from the dimensions and count the affected rows."""
    currency_keys = currencies.select(
        F.col("currency_code").alias("target_currency"), "currency_code"
    )
    date_keys = dates.select("date", F.col("date").alias("calendar_date"))
    missing_keys = F.create_map(
        F.lit("currency"),
        F.when(F.col("currency_code").isNull(), F.col("target_currency")),
        F.lit("date"),
        F.when(F.col("calendar_date").isNull(), F.col("date").cast("string")),
    )
    return (
        silver.join(currency_keys, "target_currency", "left")
        .join(date_keys, "date", "left")
        .filter(F.col("currency_code").isNull() | F.col("calendar_date").isNull())
        .select(
            "date",
            "base_currency",
            F.explode(missing_keys).alias("dimension", "missing_key"),
        )
        .filter(F.col("missing_key").isNotNull())
        .groupBy("dimension", "missing_key")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct("base_currency").alias("bases"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
