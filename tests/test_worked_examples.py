"""Test queries on small inputs with hand-computed results, covering ties, nulls and boundaries.

All codes, rates and malformed payloads are synthetic. Day 1 is Monday, 1 June 2026.
"""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from fxstrata.queries import catalogue
from tests.builders import (
    NOON,
    make_body,
    day,
    minutes_after_noon,
    with_sequence_numbers,
    pull,
    make_response,
    write_dataset,
)
from tests.compare import assert_same_rows

USD_EUR = ("USD", "EUR")


def log(*pulls: tuple) -> dict:
    return {"raw_rates": with_sequence_numbers(pulls)}


def landed(*responses: tuple) -> dict:
    """Build the feed_responses input with every response duplicated to simulate redelivery."""
    return {"feed_responses": with_sequence_numbers(responses) * 2}


def build_request_tables(*rows: tuple) -> dict:
    """Build the rate_requests input from (base, target, date) tuples, duplicating the first request."""
    requests = with_sequence_numbers((*row, Decimal(1), NOON) for row in rows)
    return {"rate_requests": requests + requests[:1]}


def daily(**rates: list) -> dict:
    """Build USD pulls for consecutive days, omitting each target currency once its rate list is exhausted."""
    day_offsets = range(max(map(len, rates.values())))
    daily_rates = (
        {code: values[n] for code, values in rates.items() if n < len(values)}
        for n in day_offsets
    )
    return log(
        *(
            pull(day_number, day_rates)
            for day_number, day_rates in enumerate(daily_rates, 1)
        )
    )


def midnight(day_number: int, seconds: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(day_number), dt.time()) + dt.timedelta(
        seconds=seconds
    )


SPARSE_RATE_LOG = log(
    *(
        pull(n, {"EUR": rate})
        for n, rate in [(-40, 4), (1, 2), (15, 9), (30, 1), (31, 3)]
    )
)

# Query name -> (input tables, expected rows).
EXAMPLES = {
    "feed_latest_quotes": (
        landed(
            make_response(make_body(day(2), {"EUR": 1})),
            make_response(
                make_body(day(2), {"EUR": -2, "GBP": "3", "JPY": 4}), asked=day(2)
            ),
            make_response(make_body(day(1), {"EUR": 5})),
            make_response(make_body(day(3), {"EUR": 6}), error="timeout"),
            make_response(make_body(day(1), {"JPY": 0}, "CHF")),
        )
        | {
            "load_settings": [
                ("USD", " eur,,gbp", 1),
                ("CHF", " ", 1),
                ("NOK", None, 1),
            ]
        },
        [
            (*USD_EUR, day(2), -2.0, 2),
            ("USD", "GBP", day(2), None, 2),
            ("CHF", "JPY", day(1), 0.0, 5),
        ],
    ),
    "feed_dated_lookup": (
        landed(
            make_response(make_body(day(5), {"EUR": 1, "GBP": 9})),
            make_response(make_body(day(5), {"EUR": 2})),
            make_response(make_body(day(8), {"EUR": 0})),
        )
        | build_request_tables(
            ("", "eur", day(7)),
            ("usd", "GBP", day(5)),
            (None, "EUR", None),
            (*USD_EUR, day(4)),
        ),
        [
            (1, "USD", day(7), day(5), 2, 2.0),
            (2, "USD", day(5), day(5), 2, None),
            (3, "USD", None, day(8), 3, 0.0),
            (4, "USD", day(4), None, None, None),
        ],
    ),
    "currency_list_read": (
        {
            "currency_lists": [
                (1, '{"A": "old", "B": 7, "a": " x "}', minutes_after_noon(5)),
                (2, '{"A": "\\u00e9", "B": null}', minutes_after_noon(1)),
                (3, '{"A": ""}', minutes_after_noon(9)),
                (4, '{"A": "cut', minutes_after_noon(9)),
                (5, None, minutes_after_noon(9)),
            ]
        },
        [
            ("A", "é", 2, minutes_after_noon(1), minutes_after_noon(5)),
            ("a", " x ", 1, minutes_after_noon(5), minutes_after_noon(5)),
        ],
    ),
    "feed_silver_reconciliation": (
        log(pull(1, {"SAME": 1, "DIFF": 2, "LOST": 3}), pull(2, {"EUR": 1}))
        | landed(
            make_response(make_body(day(1), {"SAME": 7})),
            make_response(
                make_body(day(1), {"SAME": "1.0", "DIFF": 4, "LOST": 0, "NEW": 5})
            ),
            make_response(make_body(day(3), {"EUR": 1})),
        ),
        [
            (day(1), "USD", "DIFF", "different", 2.0, 4.0),
            (day(1), "USD", "LOST", "only_in_silver", 3.0, None),
            (day(1), "USD", "NEW", "only_in_feed", None, 5.0),
        ],
    ),
    "inferred_holidays": (
        landed(
            make_response(make_body(day(1), {"EUR": 1}), day(2)),
            make_response(make_body(day(2), {"EUR": 1}), day(2), base="usd"),
            make_response(make_body(day(2), {"EUR": 1}), day(3)),
            make_response(None, day(3), error="timeout"),
            make_response(make_body(day(5), {"EUR": 1}), day(6)),
        ),
        [(day(2), 2, 1, False), (day(3), 1, 1, True)],
    ),
    "feed_failure_runs": (
        landed(
            make_response("[]", at=minutes_after_noon(9)),
            make_response(None, error="timeout", at=minutes_after_noon(1)),
            make_response("<html>", at=minutes_after_noon(2)),
            make_response(make_body(day(1), {"EUR": 1}), at=minutes_after_noon(2)),
        ),
        [
            (2, "USD", minutes_after_noon(1), 2, 1, minutes_after_noon(2)),
            (1, "USD", minutes_after_noon(9), 1, 0, None),
        ],
    ),
    "backfill_missing_dates": (
        log(pull(3, {"EUR": 1, "GBP": 1}), pull(4, {"EUR": 0}), pull(5, {"EUR": 1}))
        | {"load_settings": [("USD", "gbp,eur", 5), ("CHF", "", 0), ("NOK", None, -1)]},
        [
            ("USD", day(4), "no_valid_rate", "EUR,GBP"),
            ("USD", day(5), "incomplete", "GBP"),
            ("USD", day(8), "never_loaded", "EUR,GBP"),
            ("CHF", day(8), "never_loaded", ""),
        ],
    ),
    "missing_currency_reasons": (
        log(pull(1, {"UZS": 1}), pull(1, {"EUR": None, "gbp": 1, "RUB": True})),
        [
            (day(1), "USD", "EUR", "filtered_out"),
            (day(1), "USD", "GBP", "not_returned"),
            (day(1), "USD", "UZS", "not_returned"),
        ],
    ),
    "bronze_audit_counts": (
        log(
            pull(1, {}),
            pull(1, "{", at=minutes_after_noon(3)),
            pull(1, {}, "usd"),
            pull(2, {}),
        ),
        [
            ("2026-06-01", 3, 2, minutes_after_noon(3)),
            ("2026-06-02", 1, 1, NOON),
            ("all", 4, 3, minutes_after_noon(3)),
        ],
    ),
    "bronze_repull_audit": (
        log(
            *(
                pull(1, rates)
                for rates in ({"A": 1}, {"B": 0, "A": "1.0"}, {"A": 2}, {"A": True})
            ),
            *(pull(2, rates) for rates in ("{", {}, {"A": 1})),
        ),
        [("USD", 7, 2, 2, 3, 1)],
    ),
    "layer_reconciliation": (
        log(
            *map(pull, [1, 1, 2, 30, 31], [{"A": 1}, "{", {}, {"A": 1, "B": None}, []])
        ),
        [("USD", day(1), 4, 1, 1, 2, 1, 1), ("USD", day(31), 1, 0, 1, 0, 0, 0)],
    ),
    "load_delay_report": (
        log(
            pull(1, {}, at=midnight(1, -10)),
            pull(1, {}, at=midnight(20)),
            pull(2, {}, at=midnight(2)),
            pull(3, "{", at=midnight(5, -1)),
            pull(4, {}, at=midnight(6)),
        ),
        [("USD", day(1), 4, 1, 86_399.5, 172_800)],
    ),
    "quoted_currency_changes": (
        log(pull(1, {"A": 1}), pull(2, "{"), pull(3, {"A": None, "a": 0}), pull(9, {})),
        [
            (day(3), "USD", "a", "added", day(1)),
            (day(9), "USD", "A", "removed", day(3)),
            (day(9), "USD", "a", "removed", day(3)),
        ],
    ),
    "rate_revision_history": (
        log(
            *(
                pull(1, {"EUR": rate}, at=minutes_after_noon(minutes))
                for minutes, rate in [(0, 1), (1, "1"), (2, 2), (2, 0), (4, 2)]
            )
        ),
        [
            (day(1), *USD_EUR, 1, 1.0, minutes_after_noon(0), minutes_after_noon(2)),
            (day(1), *USD_EUR, 2, 2.0, minutes_after_noon(2), minutes_after_noon(2)),
            (day(1), *USD_EUR, 3, 2.0, minutes_after_noon(4), None),
        ],
    ),
    "rate_revision_impact": (
        log(
            pull(1, dict.fromkeys("ABCD", 4)),
            pull(1, {"A": 4, "B": 5, "C": 2}, at=minutes_after_noon(2)),
        ),
        [("USD", day(1), 4, 2, 1, 37.5, 50.0, 120)],
    ),
    "dimension_coverage_gaps": (
        log(
            pull(1, {"EUR": 1, "eur": 1, "BAD": 0}),
            pull(2, {"eur": 1, "EUR": 1}, "CHF"),
        )
        | {"dim_currencies": [("EUR", "Euro", None, None)]}
        | {"dim_dates": [(day(1), 2026, 6, 1, 0, 1)]},
        [
            ("currency", "eur", 2, 2, day(1), day(2)),
            ("date", "2026-06-02", 2, 1, day(2), day(2)),
        ],
    ),
    "rolling_volatility": (
        daily(EUR=[1, 2] * 10 + [1], FLAT=[3] * 21, YOUNG=[1, 2] * 10),
        [
            (day(21), *USD_EUR, -math.log(2), math.log(2) * math.sqrt(20 / 19 * 252)),
            (day(21), "USD", "FLAT", 0.0, 0.0),
        ],
    ),
    "daily_top_movers": (
        daily(FLAT=[1, 1], DOWN=[2, 1], **dict.fromkeys("aABCDEFGHIJ", [1, 2])),
        [
            (day(2), "up", n, "USD", code, None, 2.0, 100.0)
            for n, code in enumerate("ABCDEFGHIJ", 1)
        ]
        + [(day(2), "down", 1, "USD", "DOWN", None, 1.0, -50.0)],
    ),
    "average_crossovers": (
        daily(EUR=[2, 4, 3, 1, 10]),
        [
            (day(4), *USD_EUR, 1.0, 2.5, "down", day(2)),
            (day(5), *USD_EUR, 10.0, 4.0, "up", day(4)),
        ],
    ),
    "max_drawdown": (
        daily(EUR=[4, 4, 2, 4, 8, 4], UP=[1, 1, 2], LOST=[4, 3]),
        [
            (*USD_EUR, 50.0, day(1), day(3), day(4)),
            ("USD", "UP", 0.0, None, None, None),
            ("USD", "LOST", 25.0, day(1), day(2), None),
        ],
    ),
    "base_strength_index": (
        log(
            pull(1, {"A": 1, "B": 1}),
            pull(4, {"A": 2, "B": 8, "C": 1}),
            pull(5, {"D": 7}),
        ),
        [
            ("USD", day(1), 0, 100.0),
            ("USD", day(4), 2, 400.0),
            ("USD", day(5), 0, 400.0),
        ],
    ),
    "change_correlations": (
        daily(A=[1, 2] * 10 + [1], B=[2, 1] * 10 + [2], C=[5] * 21, YOUNG=[1, 2] * 10),
        [
            ("USD", "A", "B", 20, -1.0),
            ("USD", "A", "C", 20, None),
            ("USD", "B", "C", 20, None),
        ],
    ),
    "pair_trend_models": (
        daily(EUR=[2**n for n in range(20)], FLAT=[3] * 20, YOUNG=[3] * 19),
        [
            (*USD_EUR, 20, math.log(2), 2.0**19, 1.0),
            ("USD", "FLAT", 20, 0.0, 3.0, None),
        ],
    ),
    "approx_top_requested_pairs": (
        build_request_tables(
            *[("EUR", "USD", None)] * 5,
            *[("usd", "GBP", None)] * 3,
            *[("", "eur", None)] * 992,
            *[("USD", "", None), ("USD", None, None)] * 300,
        ),
        [("EUR", "USD", 5), (*USD_EUR, 992)],
    ),
    "pair_publication_gaps": (
        log(
            *(
                pull(day_number, {"EUR": rate})
                for day_number, rate in [(5, 1), (8, 2), (9, 0), (15, 3)]
            )
        ),
        [(*USD_EUR, day(8), day(15), 4, 2.0, 3.0)],
    ),
    "frozen_rate_runs": (
        daily(EUR=[1, 1, None, 1, 1, 1, 2, 2, 2, 2, 1, 1, 1, 1, 1]),
        [
            (*USD_EUR, day(1), day(6), 5, 1.0, False),
            (*USD_EUR, day(11), day(15), 5, 1.0, True),
        ],
    ),
    "rate_spike_outliers": (
        daily(EUR=[4, 6, 11, 2], EDGE=[2, 4, 1], TWO=[1, 100]),
        [(day(3), *USD_EUR, 11.0, 5.0, "high"), (day(4), *USD_EUR, 2.0, 5.0, "low")],
    ),
    "cross_rates": (
        log(pull(1, {"a": 8, "B": 2, "C": 1, "D": 0}), pull(2, {"B": 1})),
        [
            (day(1), "USD", *cross_rate)
            for cross_rate in [("B", "C", 0.5), ("B", "a", 4.0), ("C", "a", 8.0)]
        ],
    ),
    "rebase_history_to_usd": (
        log(
            pull(1, {"A": 3, "B": 100}),
            pull(1, {"USD": 2, "A": 8}, "X"),
            pull(1, {"A": 6, "B": 4}, "Y"),
            pull(2, {"A": 6}, "Y"),
        ),
        [
            (day(1), "X", "USD", 2.0, "USD", 1.0),
            (day(1), "X", "A", 8.0, "USD", 4.0),
            (day(1), "Y", "A", 6.0, "A", 3.0),
            (day(1), "Y", "B", 4.0, "A", 2.0),
            (day(2), "Y", "A", 6.0, None, None),
        ],
    ),
    "wide_rate_sheet": (
        log(pull(1, {"EUR": 0.1, "UZS": 1e21, "GBP": 0}), pull(2, {"eur": 1})),
        [(day(1), "USD", 1e21, None, 0.1, None)],
    ),
    "inverse_rate_check": (
        log(
            *(pull(day_number, {"EUR": 2, "USD": 1}) for day_number in (1, 2, 3)),
            *(
                pull(n, {"USD": rate}, "EUR")
                for n, rate in [(1, 0.5004), (2, 0.5006), (4, 1)]
            ),
        ),
        [
            (day(1), "EUR", "USD", 0.5004, 2.0, 1.0008, True),
            (day(2), "EUR", "USD", 0.5006, 2.0, 1.0012, False),
        ],
    ),
    "triangle_rate_check": (
        log(
            *(
                pull(day_number, {"EUR": 2, "GBP": 6, "USD": 1})
                for day_number in (1, 2, 3)
            ),
            *(
                pull(day_number, {"GBP": rate}, "EUR")
                for day_number, rate in [(1, 3), (2, 3.3), (3, 0)]
            ),
        ),
        [("USD", "EUR", "GBP", 2, 1, 1.0, 1.1)],
    ),
    "calendar_filled_rates": (
        daily(EUR=[None, 2, 0, 3, None]),
        [
            (day(2), *USD_EUR, 2.0, day(2), False),
            (day(3), *USD_EUR, 2.0, day(2), True),
            (day(4), *USD_EUR, 3.0, day(4), False),
        ],
    ),
    "period_average_rates": (
        SPARSE_RATE_LOG,
        [
            (*USD_EUR, "month", dt.date(2026, 4, 1), 1, 4.0, 4.0),
            (*USD_EUR, "month", day(1), 3, 4.0, 1.0),
            (*USD_EUR, "month", day(31), 1, 3.0, 3.0),
            (*USD_EUR, "quarter", dt.date(2026, 4, 1), 4, 4.0, 1.0),
            (*USD_EUR, "quarter", day(31), 1, 3.0, 3.0),
            (*USD_EUR, "year", dt.date(2026, 1, 1), 5, 3.8, 3.0),
        ],
    ),
    "monthly_rate_bars": (
        SPARSE_RATE_LOG,
        [
            (*USD_EUR, dt.date(2026, 4, 1), 4.0, 4.0, 4.0, 4.0, 1, None),
            (*USD_EUR, day(1), 2.0, 9.0, 1.0, 1.0, 3, -75.0),
            (*USD_EUR, day(31), 3.0, 3.0, 3.0, 3.0, 1, 200.0),
        ],
    ),
    "trailing_returns": (
        SPARSE_RATE_LOG,
        [(day(31), *USD_EUR, 3.0, -200 / 3, 50.0, None, None)],
    ),
}

RUN_TIMES = {"backfill_missing_dates": {"as_of": midnight(8)}}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected example. Small jobs leave most cores idle, so they run concurrently."""

    def run_example(name: str, dataset_dir):
        write_dataset(dataset_dir, **EXAMPLES[name][0])
        return catalogue()[name](
            spark, str(dataset_dir), **RUN_TIMES.get(name, {})
        ).toArrow()

    selected_items = [
        item for item in request.session.items if item.path == request.path
    ]
    query_names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
