"""A directory of input tables, each stored as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxstrata.schemas import INPUT_TABLES
from fxstrata.sources.files import Location, to_exact_glob, file_stream

# Spark's minimum file split size, which limits parallelism for slow-to-parse compressed JSON.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Dataset:
    """Reads the tables of `schemas.INPUT_TABLES` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for parsing, repartitioning if too few splits would leave cores idle."""
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_splits = Location(self.spark, self.path(table)).size() / _MIN_SPLIT_BYTES
        return df.repartition(parallelism) if num_splits < parallelism / 2 else df

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read a table as a stream. `options` such as `maxBytesPerTrigger` set micro-batch size."""
        reader = file_stream(self.spark, INPUT_TABLES[table], **options)
        return reader.parquet(to_exact_glob(self.path(table)))
