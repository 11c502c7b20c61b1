"""Explicit schemas and key columns. The library never infers a schema from files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

PAIR = ["base_currency", "target_currency"]
RATE_KEY = ["date", *PAIR]
SNAPSHOT_KEY = ["fetch_date", "base_currency"]
PULL_ORDER = ["inserted_at", "id"]


def schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parents`, followed by `columns`."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_RATES = schema(
    id=BIGINT,
    fetch_date=DATE,
    base_currency=STRING,
    raw_json=STRING,
    inserted_at=TIMESTAMP,
)

# Pulls appended by this library include lineage columns for their source response or correction.
TRACED_RAW_RATES = schema(
    RAW_RATES,
    requested_base=STRING,
    requested_date=DATE,
    arrival_seq=BIGINT,
    snapshot_seq=BIGINT,
)

DIM_CURRENCIES = schema(
    currency_code=STRING, name=STRING, symbol=STRING, country=STRING
)

DIM_DATES = schema(
    date=DATE, year=INT, month=INT, day=INT, day_of_week=INT, is_weekday=INT
)

CLEANED_RATES = schema(
    date=DATE,
    base_currency=STRING,
    target_currency=STRING,
    exchange_rate=DOUBLE,
    load_timestamp=TIMESTAMP,
)

AGGREGATED_RATES = schema(
    date=DATE,
    base_currency=STRING,
    target_currency=STRING,
    exchange_rate=DOUBLE,
    rate_change_pct=DOUBLE,
    seven_day_avg=DOUBLE,
    target_currency_name=STRING,
    target_currency_symbol=STRING,
    target_currency_country=STRING,
    year=INT,
    month=INT,
    day=INT,
    is_weekday=INT,
    load_timestamp=TIMESTAMP,
)

FEED_RESPONSES = schema(
    arrival_seq=BIGINT,
    requested_base=STRING,
    requested_date=DATE,
    body=STRING,
    error=STRING,
    received_at=TIMESTAMP,
)

PENDING_SNAPSHOTS = schema(snapshot_seq=BIGINT, payload=STRING)

LOAD_SETTINGS = schema(
    base_currency=STRING, target_currencies=STRING, backfill_days=INT
)

RATE_REQUESTS = schema(
    request_id=BIGINT,
    base_currency=STRING,
    target_currency=STRING,
    requested_date=DATE,
    amount=DecimalType(18, 2),
    requested_at=TIMESTAMP,
)

CURRENCY_METADATA = schema(schema(entry_seq=BIGINT), DIM_CURRENCIES)

CURRENCY_LISTS = schema(list_seq=BIGINT, body=STRING, received_at=TIMESTAMP)

INPUT_TABLES = {
    "raw_rates": RAW_RATES,
    "dim_currencies": DIM_CURRENCIES,
    "dim_dates": DIM_DATES,
    "feed_responses": FEED_RESPONSES,
    "pending_snapshots": PENDING_SNAPSHOTS,
    "load_settings": LOAD_SETTINGS,
    "rate_requests": RATE_REQUESTS,
    "currency_metadata": CURRENCY_METADATA,
    "currency_lists": CURRENCY_LISTS,
}
