"""Landing zones for JSON Lines files written by upstream feed clients and request services."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxstrata.schemas import INPUT_TABLES, STRING, schema
from fxstrata.sources.files import file_stream

_CORRUPT_RECORD_COLUMN = "unreadable_line"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "timeZone": "UTC"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Columns that must be non-null to identify and order a record.
_REQUIRED_COLUMNS = {
    "feed_responses": ("arrival_seq", "requested_base", "received_at"),
    "pending_snapshots": ("snapshot_seq",),
    "rate_requests": ("request_id", "requested_at"),
    "currency_lists": ("list_seq", "received_at"),
}


@dataclass(frozen=True)
class Landing:
    """A directory of JSON Lines records for `table`. Malformed lines never fail a job."""

    spark: SparkSession
    folder: str
    table: str = "feed_responses"

    def read(self) -> DataFrame:
        return self._lines().filter(self._is_record()).drop(_CORRUPT_RECORD_COLUMN)

    def stream(self, **options: str | int) -> DataFrame:
        """Read valid records as a stream, oldest file first."""
        return (
            self._arriving_lines(**options)
            .filter(self._is_record())
            .drop(_CORRUPT_RECORD_COLUMN)
        )

    def unreadable_lines(self, as_stream: bool = False) -> DataFrame:
        """Return the source `file` and text of each `line` that `read` and `stream` reject."""
        lines_df = self._arriving_lines() if as_stream else self._lines()
        record_json = F.to_json(F.struct(*INPUT_TABLES[self.table].names))
        return lines_df.filter(~self._is_record()).select(
            F.col("_metadata.file_path").alias("file"),
            F.coalesce(_CORRUPT_RECORD_COLUMN, record_json).alias("line"),
        )

    def land(self, df: DataFrame) -> None:
        """Append `df` to the landing zone as new files."""
        writer = df.select(*INPUT_TABLES[self.table].names).write.mode("append")
        writer.options(timeZone="UTC", timestampFormat=_TIMESTAMP_FORMAT).json(
            self.folder
        )

    def _schema(self) -> StructType:
        return schema(INPUT_TABLES[self.table], **{_CORRUPT_RECORD_COLUMN: STRING})

    def _lines(self) -> DataFrame:
        return (
            self.spark.read.schema(self._schema())
            .options(**_JSON_OPTIONS)
            .json(self.folder)
        )

    def _arriving_lines(self, **options: str | int) -> DataFrame:
        return file_stream(self.spark, self._schema(), **_JSON_OPTIONS, **options).json(
            self.folder
        )

    def _is_record(self) -> Column:
        not_null_checks = (
            F.col(name).isNotNull() for name in _REQUIRED_COLUMNS[self.table]
        )
        return reduce(and_, not_null_checks, F.col(_CORRUPT_RECORD_COLUMN).isNull())
