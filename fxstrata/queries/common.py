"""Shared helpers for the predefined queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstrata.operators import conversions, silver
from fxstrata.sources.dataset import Dataset
from fxstrata.sources.scratch import scratch_folder
from fxstrata.store import RateStore

# Default reference timestamp, used when a query is not given an explicit `as_of`.
AS_OF = dt.datetime(2024, 1, 30, 3, tzinfo=dt.UTC)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a dataset."""
    return [Dataset(spark, data_dir).read(name) for name in names]


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("raw_rates")


def read_all_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze, repartitioned if needed, for queries that also parse superseded pulls."""
    return Dataset(spark, data_dir).read_spread("raw_rates")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read_spread("feed_responses")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.cleaned_rates(read_bronze(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.cleaned_snapshots(read_bronze(spark, data_dir))


def read_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "dim_currencies", "dim_dates")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversions.deduplicate_requests(
        Dataset(spark, data_dir).read("rate_requests")
    )


def create_seeded_store(spark: SparkSession, data_dir: str) -> RateStore:
    """Create a temporary store seeded with the dataset's Bronze table and dimensions."""
    return RateStore.adopt(Dataset(spark, data_dir), scratch_folder(spark, "store"))


def create_empty_store(spark: SparkSession) -> RateStore:
    """Create an empty temporary store."""
    return RateStore(spark, scratch_folder(spark, "store"))
