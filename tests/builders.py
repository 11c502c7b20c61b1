"""Test data builders. All currency codes, rates and malformed payloads are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxstrata import schemas

MONDAY = dt.date(2026, 6, 1)
NOON = dt.datetime(2026, 6, 30, 12)


def day(number: int) -> dt.date:
    """Return the given day of June 2026 (day 1 is a Monday), rolling over into later months."""
    return MONDAY + dt.timedelta(days=number - 1)


def minutes_after_noon(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> Path:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def make_payload(date: dt.date | str | None, rates, base: str | None = "USD") -> str:
    date_str = date.isoformat() if isinstance(date, dt.date) else date
    return json.dumps({"amount": 1.0, "base": base, "date": date_str, "rates": rates})


def make_body(date: dt.date | str | None, rates: dict, base: str | None = "USD") -> str:
    date_str = date.isoformat() if isinstance(date, dt.date) else date
    return json.dumps(
        [
            {"date": date_str, "base": base, "quote": code, "rate": rate}
            for code, rate in rates.items()
        ]
    )


def pull(number: int, rates, base: str = "USD", at: dt.datetime = NOON) -> tuple:
    """Build a Bronze row without its id. `rates` is a dict or a raw payload string."""
    payload = (
        rates if isinstance(rates, str) else make_payload(day(number), rates, base)
    )
    return day(number), base, payload, at


def with_sequence_numbers(rows: Iterable[tuple], first: int = 1) -> list[tuple]:
    return [(sequence_number, *row) for sequence_number, row in enumerate(rows, first)]


def bronze(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, schemas.RAW_RATES, with_sequence_numbers(rows))


def make_response(
    body: str | None,
    asked: dt.date | None = None,
    base: str = "USD",
    error: str | None = None,
    at: dt.datetime = NOON,
) -> tuple:
    """Build a feed response row without its arrival sequence number."""
    return base, asked, body, error, at


def make_responses_df(spark: SparkSession, *responses: tuple) -> DataFrame:
    return frame(spark, schemas.FEED_RESPONSES, with_sequence_numbers(responses))


def make_pending_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return frame(spark, schemas.PENDING_SNAPSHOTS, enumerate(payloads, 1))


def make_settings_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return frame(spark, schemas.LOAD_SETTINGS, rows or [("USD", None, None)])


def silver(spark: SparkSession, rates: Iterable[tuple]) -> DataFrame:
    """Build a Silver DataFrame from (date, base, target, rate) rows."""
    return frame(spark, schemas.CLEANED_RATES, [(*rate, NOON) for rate in rates])


def make_rate_series(
    values: Iterable[float], base: str = "USD", target: str = "EUR"
) -> list[tuple]:
    """Build rate rows for one currency pair on consecutive days."""
    return [
        (day(number), base, target, float(value))
        for number, value in enumerate(values, 1)
    ]
