"""The rate store: a directory containing Bronze, both dimensions and their derived tables."""

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxstrata import schemas
from fxstrata.operators import gold, quality, silver
from fxstrata.sources.dataset import Dataset
from fxstrata.sources.files import Location
from fxstrata.sources.tables import AppendTable, KeyedTable

TABLES = ("raw_rates", "dim_currencies", "dim_dates")
VIEWS = ("cleaned_rates", "aggregated_rates")

_ORIGIN_FILE = "_origin"

# Session config key holding the root of the store that backs the session's temp views.
_SERVED_ROOT = "spark.fxstrata.servedStore"


class RateStore:
    """The store at `root`, which need not exist yet.

    `cleaned_rates()` and `aggregated_rates()` are computed from Bronze on every read. `silver`
    and `gold` are their optional materialized copies, maintained by `plans.refresh`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._address = Location(spark, root).qualified()
        self._is_loading = False

        origin_file = Location(spark, f"{root}/{_ORIGIN_FILE}")
        origin = (
            Dataset(spark, origin_file.read_text()) if origin_file.exists() else None
        )

        def get_options(name: str) -> dict:
            return {
                "origin": origin and origin.path(name),
                "on_commit": self._follow_commit,
            }

        self.bronze = self.log(
            "raw_rates", schemas.TRACED_RAW_RATES, **get_options("raw_rates")
        )
        self.calendar = self.log(
            "dim_dates", schemas.DIM_DATES, **get_options("dim_dates")
        )
        self.currencies = self.table(
            "dim_currencies",
            schemas.DIM_CURRENCIES,
            ["currency_code"],
            **get_options("dim_currencies"),
        )
        self.silver = self.table(
            "silver", schemas.CLEANED_RATES, schemas.RATE_KEY, monthly=True
        )
        self.gold = self.table(
            "gold", schemas.AGGREGATED_RATES, schemas.RATE_KEY, monthly=True
        )

    @classmethod
    def adopt(cls, dataset: Dataset, root: str) -> "RateStore":
        """Create a store that references a dataset's Bronze and dimensions without copying them.

        The dataset is treated as read-only; all new data is written under `root`.
        """
        spark = dataset.spark
        if Location(spark, root).children():
            raise ValueError(f"{root} is not empty")
        if missing_tables := [name for name in TABLES if not dataset.has(name)]:
            raise ValueError(f"{dataset.folder} lacks {', '.join(missing_tables)}")
        origin_path = Location(spark, dataset.folder).qualified()
        Location(spark, f"{root}/{_ORIGIN_FILE}").write_text(origin_path)
        return cls(spark, root)

    def initialize(self) -> "RateStore":
        """Create missing tables and register the temp views. Idempotent."""
        for table in (self.bronze, self.currencies, self.calendar):
            table.create()
        self.register_views()
        return self

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Defer view refreshes during a multi-table load, then initialize the store once on exit."""
        self._is_loading = True
        try:
            yield
        finally:
            self._is_loading = False
            self.initialize()

    def register_views(self) -> None:
        """Register temp views for this store, which then refresh on this session's writes.

        Call it again to pick up writes from other applications.
        """
        bronze_df = self.raw_rates()
        currencies_df, calendar_df = self.dimensions()
        silver_df = silver.cleaned_rates(bronze_df)
        gold_df = gold.aggregated_rates(silver_df, currencies_df, calendar_df)
        for name, df in zip(
            TABLES + VIEWS, (bronze_df, currencies_df, calendar_df, silver_df, gold_df)
        ):
            df.createOrReplaceTempView(name)
        self.spark.conf.set(_SERVED_ROOT, self._address)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the store's latest state, including writes from other applications."""
        self.register_views()
        return self.spark.sql(statement)

    def raw_rates(self) -> DataFrame:
        return self.bronze.read().select(*schemas.RAW_RATES.names)

    def cleaned_rates(self) -> DataFrame:
        return silver.cleaned_rates(self.raw_rates())

    def aggregated_rates(self) -> DataFrame:
        return gold.aggregated_rates(self.cleaned_rates(), *self.dimensions())

    def validate(
        self, date: dt.date | str, base: str, codes: Iterable[str]
    ) -> DataFrame:
        """Return one row listing the `codes` missing from the snapshot for `date` and `base`."""
        return quality.validate_snapshot(self.raw_rates(), date, base, codes)

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Return the currency and calendar dimensions."""
        return self.currencies.read(), self.calendar.read()

    def log(self, name: str, schema: StructType, **options) -> AppendTable:
        """Return an append-only table in this store."""
        return AppendTable(self.spark, f"{self.root}/{name}", schema, **options)

    def table(
        self, name: str, schema: StructType, key: list[str], **options
    ) -> KeyedTable:
        """Return a table in this store with one row per `key`."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, **options)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, kept beside its output so that both move together."""
        return f"{self.root}/_streams/{name}"

    def _follow_commit(self) -> None:
        if (
            not self._is_loading
            and self.spark.conf.get(_SERVED_ROOT, None) == self._address
        ):
            self.register_views()
