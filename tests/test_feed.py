import datetime as dt
import json
import re

from fxstrata.operators import feed, quality
from fxstrata.queries.feed import feed_normalize
from fxstrata.queries.layers import silver_cleaned_rates
from fxstrata.queries.quality import bronze_winning_snapshots, invalid_rate_quarantine
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_body,
    bronze,
    day,
    pull,
    make_response,
    make_responses_df,
    make_settings_df,
)
from tests.compare import assert_same_rows, collect_sorted


def try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def reference_normalize(body: str | None, error: str | None) -> tuple:
    elements = try_parse_json(body)
    null_fields = (None,) * 5
    if error is not None:
        return "failed", *null_fields
    if not (isinstance(elements, list) and elements) or not all(
        isinstance(e, dict) and isinstance(e.get("quote"), str) and "rate" in e
        for e in elements
    ):
        return "malformed", *null_fields
    date = elements[0].get("date")
    base = elements[0].get("base")
    try:
        fetch_date = dt.date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", date).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return "bad_date", *null_fields
    if not (isinstance(base, str) and base):
        return "bad_base", *null_fields
    quotes = sorted({element["quote"] for element in elements})
    raw_values = [
        [e["rate"] for e in elements if e["quote"] == quote][-1] for quote in quotes
    ]
    parsed_rates = [
        float(value) if type(value) in (int, float) else None for value in raw_values
    ]
    payload = dict(
        amount=1.0, base=base, date=date, rates=dict(zip(quotes, raw_values))
    )
    return "usable", fetch_date, base, quotes, parsed_rates, payload


def test_normalization_matches_python_reference(spark, awkward):
    expected = {
        arrival_seq: reference_normalize(body, error)
        for arrival_seq, _, _, body, error, _ in generate_edge_case_tables()[
            "feed_responses"
        ]
    }
    rows = collect_sorted(feed_normalize(spark, str(awkward)))
    assert len(rows) == len(expected)
    assert {row[0]: (*row[1:-1], try_parse_json(row[-1])) for row in rows} == expected
    assert len({status for status, *_ in expected.values()}) == 5


def test_normalization_uses_first_date_and_last_duplicate_quote(spark):
    elements = try_parse_json(make_body(day(1), {"EUR": 0.89})) + try_parse_json(
        make_body(day(2), {"EUR": None}, "X")
    )
    (row,) = feed.normalize_responses(
        make_responses_df(spark, make_response(json.dumps(elements)))
    ).collect()
    assert (row.fetch_date, row.base_currency, row.rates) == (day(1), "USD", [None])
    assert try_parse_json(row.raw_json)["rates"] == {"EUR": None}


def test_quality_report_counts_all_valid_rates_but_only_expected_invalid_rates(spark):
    bronze_df = bronze(
        spark, pull(1, {"EUR": 0.9, "GBP": None, "RUB": 0, "JPY": 150, "CHF": -1})
    )
    expected_codes = ["EUR", "GBP", "RUB", "UZS"]
    assert collect_sorted(
        quality.quality_report(bronze_df, make_settings_df(spark), due_date=day(2))
    ) == [
        (day(1), "USD", 2, expected_codes, ["GBP", "RUB", "UZS"], 2),
        (day(2), "USD", 0, expected_codes, expected_codes, 0),
    ]


def test_every_latest_snapshot_entry_is_in_silver_or_quarantine(spark, awkward):
    entries = {}
    for snapshot in bronze_winning_snapshots(spark, str(awkward)).collect():
        payload = try_parse_json(snapshot.raw_json)
        if isinstance(payload, dict) and isinstance(payload.get("rates"), dict):
            for code, value in payload["rates"].items():
                entries[snapshot.fetch_date, snapshot.base_currency, code] = (
                    snapshot.id,
                    value,
                )
    quarantined_rows = collect_sorted(invalid_rate_quarantine(spark, str(awkward)))
    silver_rows = collect_sorted(silver_cleaned_rates(spark, str(awkward)))
    assert_same_rows([row[:3] for row in quarantined_rows + silver_rows], entries)
    assert quarantined_rows and all(
        entries[row[:3]] == (row[3], try_parse_json(row[5])) for row in quarantined_rows
    )
