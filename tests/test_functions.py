"""Test column expressions against Python reference implementations on synthetic input."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxstrata.functions.codes import code_list
from fxstrata.functions.dates import iso_date, weekdays_between
from fxstrata.functions.payloads import snapshot_rates
from fxstrata.schemas import DATE, STRING, schema
from tests.builders import frame

# Each example runs a Spark job, so use few examples and batch many values into each.
hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)

NUMBERS = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -(10**45), 10**45
)
NUMBER_LIKE = st.text(" \t+-.eE0123456789xdf", max_size=4)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | NUMBER_LIKE | st.text(max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("rates"), children),
    max_leaves=2,
)
DATES = st.dates(dt.date(1965, 1, 1), dt.date(2035, 1, 1))


def batches(strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(strategy, min_size=25, max_size=25)


def evaluate(spark, column_fn, texts: list[str]) -> list:
    df = frame(spark, schema(text=STRING), [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def reference_parse_number(value) -> float:
    if isinstance(value, str):
        numeric_prefix = re.match(r"[-+.eE0-9]*", value.lstrip(" \t\n\v\f\r"))[0]
        for end in range(len(numeric_prefix), 0, -1):
            try:
                return float(numeric_prefix[:end])
            except ValueError:
                continue
    return float(value) if isinstance(value, int | float) else 0.0


@hypothesis_settings
@given(batches(st.dictionaries(st.text(max_size=3), VALUES, max_size=6)), st.booleans())
def test_extracts_valid_rates_from_arbitrary_json(spark, snapshots, ensure_ascii):
    payloads = [
        json.dumps({"rates": rates}, ensure_ascii=ensure_ascii) for rates in snapshots
    ]
    parsed_rates = [
        {code: reference_parse_number(raw) for code, raw in rates.items()}
        for rates in snapshots
    ]
    expected = [
        {code: rate for code, rate in rates.items() if rate > 0}
        for rates in parsed_rates
    ]
    assert evaluate(spark, snapshot_rates, payloads) == expected


def test_truncated_payloads_yield_no_rates(spark):
    payload = json.dumps(
        {"rates": {"EUR": 0.9, "GBP": [{"a": "}]"}]}, "note": [{"b": 1}]}
    )
    truncated = [payload[:end] for end in range(len(payload))]
    assert evaluate(spark, snapshot_rates, [payload, *truncated]) == [{"EUR": 0.9}] + [
        {}
    ] * len(truncated)


@hypothesis_settings
@given(batches(st.text(" ,,\t\n abABéßı1", max_size=12)))
def test_code_list_normalizes_deduplicates_and_sorts(spark, texts):
    expected = [
        sorted({code.strip().upper() for code in text.split(",")} - {""})
        for text in texts
    ]
    assert evaluate(spark, code_list, texts) == expected


def test_iso_date_parses_only_valid_dates(spark):
    def try_parse_date(text: str) -> dt.date | None:
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    texts = [
        f"{year:04d}-{month:02d}-{day:02d}"
        for year in (0, 1, 1582, 1900, 2023, 2024, 9999)
        for month in (0, 2, 10, 13)
        for day in (0, 10, 29, 31, 32)
    ]
    assert evaluate(spark, iso_date, texts) == [try_parse_date(text) for text in texts]


@hypothesis_settings
@given(batches(st.tuples(DATES, st.integers(1, 30))))
def test_weekdays_between(spark, spans):
    date_ranges = [
        (start_date, start_date + dt.timedelta(days)) for start_date, days in spans
    ]
    counts_df = frame(spark, schema(first=DATE, last=DATE), date_ranges).select(
        weekdays_between(F.col("first"), F.col("last"))
    )
    assert [row[0] for row in counts_df.collect()] == [
        sum((start_date + dt.timedelta(n)).weekday() < 5 for n in range(1, days))
        for start_date, days in spans
    ]
