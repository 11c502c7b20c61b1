from decimal import Decimal
from unittest import mock

import pytest

from fxstrata import schemas
from fxstrata.operators import conversions, ordering, revaluation, revisions
from fxstrata.session import HOT_KEY_ROWS
from tests.builders import (
    NOON,
    bronze,
    day,
    frame,
    minutes_after_noon,
    with_sequence_numbers,
    pull,
    silver,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.reads import count_rows_read


def make_request(base, target, date=None, at=NOON) -> tuple:
    return base, target, date, Decimal(10), at


def make_requests_df(spark, *rows):
    return conversions.deduplicate_requests(
        frame(spark, schemas.RATE_REQUESTS, with_sequence_numbers(rows))
    )


def test_request_uses_latest_rate_as_of_requested_date(spark):
    rates_df = silver(spark, [(day(5), "USD", "EUR", 2.0), (day(8), "USD", "EUR", 3.0)])
    requests = [
        make_request("", "eur", date) for date in (day(4), day(5), day(7), None)
    ]
    priced_df = conversions.price_requests(
        make_requests_df(spark, *requests, make_request("EUR", "USD")), rates_df
    )
    amounts = [
        amount
        for _, amount in collect_sorted(priced_df, "request_id", "converted_amount")
    ]
    assert amounts == [None, 20.0, 20.0, 30.0, None]


def test_fallback_tries_pricing_methods_in_order(spark):
    rates_df = silver(spark, [(day(1), "USD", "EUR", 2.0), (day(2), "USD", "GBP", 8.0)])
    pairs = [
        ("USD", "EUR"),
        ("RUB", "RUB"),
        ("EUR", "USD"),
        ("EUR", "GBP"),
        ("EUR", "RUB"),
    ]
    priced_df = conversions.price_with_fallback(
        make_requests_df(spark, *(make_request(*p) for p in pairs)), rates_df
    )
    assert [row[3:] for row in collect_sorted(priced_df)] == [
        ("quoted", day(1), 2.0, 20.0),
        ("same_currency", None, 1.0, 10.0),
        ("inverted", day(1), 0.5, 5.0),
        ("via_usd", day(1), 4.0, 40.0),
        (None, None, None, None),
    ]


def test_coverage_suggests_backfill_starting_on_a_trading_day(spark):
    rates_df = silver(spark, [(day(1), "USD", "EUR", 2.0)])
    requests = [make_request("USD", "EUR", day(8)), make_request("USD", "EUR", day(9))]
    priced_df = conversions.price_requests(
        make_requests_df(spark, *requests, make_request("USD", "GBP", day(7))), rates_df
    )
    assert collect_sorted(conversions.pricing_coverage(priced_df, day(30))) == [
        ("USD", "EUR", 2, 0, 1, 8, day(9)),
        ("USD", "GBP", 1, 1, 0, None, day(5)),
    ]


def test_coverage_measures_latest_and_future_requests_from_the_run_date(spark):
    rates_df = silver(
        spark, [(day(1), "USD", "OLD", 2.0), (day(19), "USD", "NEW", 2.0)]
    )
    requests = [
        make_request("USD", code, date)
        for code in ("OLD", "NEW", "NONE")
        for date in (None, day(90))
    ]
    priced_df = conversions.price_requests(make_requests_df(spark, *requests), rates_df)
    assert collect_sorted(
        conversions.pricing_coverage(priced_df, run_date=day(21))
    ) == [
        ("USD", "NEW", 2, 0, 0, 2, None),
        ("USD", "NONE", 2, 2, 0, None, day(19)),
        ("USD", "OLD", 2, 0, 2, 20, day(19)),
    ]


def test_revaluation_forward_fills_balance_and_rate_through_inactive_months(spark):
    rates = [
        (day(day_number), "USD", "EUR", rate)
        for day_number, rate in ((2, 2.0), (30, 3.0), (63, 5.0))
    ]
    requests = with_sequence_numbers(
        [
            make_request("usd", "eur", day(1)),
            make_request("", "EUR", day(2)),
            (None, "EUR", None, Decimal(-4), NOON),
            ("USD", "EUR", day(3), None, NOON),
            make_request("USD", "EUR", day(123)),
            make_request("EUR", "USD", day(3)),
        ]
    )
    requests_df = frame(spark, schemas.RATE_REQUESTS, requests * 2)
    result_df = revaluation.month_end_revaluation(
        requests_df, silver(spark, rates), through=day(100)
    )
    assert [row[2:] for row in collect_sorted(result_df)] == [
        (day(30), 6, 8.0, 3.0, 18.0, 10.0),
        (day(61), 6, 8.0, 3.0, 18.0, 10.0),
        (day(92), 6, 8.0, 5.0, 30.0, 22.0),
        (day(122), 6, 8.0, 5.0, 30.0, 22.0),
    ]


def test_rate_lookup_skips_multiple_withdrawn_months_and_includes_future_dates(spark):
    withdrawn_pulls = [
        pull(day_number, rates, at=minutes_after_noon(minutes))
        for day_number in (-70, -40, -10, 1)
        for minutes, rates in ((0, {"EUR": 5}), (5, {}))
    ]
    revised_pulls = [
        pull(-200, {"EUR": 1}, at=minutes_after_noon(0)),
        pull(-200, {"EUR": 2}, at=minutes_after_noon(30)),
    ]
    future_pulls = [
        pull(100, {"EUR": 7}, at=minutes_after_noon(15)),
        pull(100, {"EUR": 8}, at=minutes_after_noon(30)),
    ]
    requests = [
        make_request("USD", "EUR", at=minutes_after_noon(10)),
        make_request("USD", "EUR", at=minutes_after_noon(20)),
    ]
    requests.append(make_request("USD", "EUR", day(99), at=minutes_after_noon(20)))
    bronze_df = bronze(spark, *withdrawn_pulls, *revised_pulls, *future_pulls)
    restated_df = revisions.restated_conversions(
        make_requests_df(spark, *requests), bronze_df
    )
    assert collect_sorted(restated_df, "request_id", "served_rate") == [
        (1, 1.0),
        (2, 7.0),
        (3, 1.0),
    ]


def test_withdrawn_rate_falls_back_to_older_month_that_is_later_revised(spark):
    bronze_df = bronze(
        spark,
        pull(-70, {"EUR": 1}, at=minutes_after_noon(0)),
        pull(1, {"EUR": 5}, at=minutes_after_noon(0)),
        pull(1, {}, at=minutes_after_noon(10)),
        pull(1, {"EUR": 5}, at=minutes_after_noon(20)),
        pull(-70, {"EUR": 2}, at=minutes_after_noon(30)),
    )
    requests = [
        make_request("USD", "EUR", at=minutes_after_noon(minutes))
        for minutes in (-1, 9, 10, 20)
    ]
    restated_df = revisions.restated_conversions(
        make_requests_df(spark, *requests), bronze_df
    )
    assert collect_sorted(restated_df) == [(3, day(-70), 1.0, 2.0, 10.0, 20.0)]


def test_restatement_does_not_rescan_months_for_counts_or_revisions(spark):
    rates = {f"C{code}": 1 for code in range(20)}
    daily_pulls = [
        pull(day_number, rates, at=minutes_after_noon(0)) for day_number in range(1, 31)
    ]
    bronze_df = bronze(
        spark,
        *daily_pulls,
        pull(30, dict.fromkeys(rates, 2), at=minutes_after_noon(10)),
    )
    requests_df = make_requests_df(
        spark, *(make_request("USD", code, at=minutes_after_noon(5)) for code in rates)
    )

    def run_restatement() -> None:
        assert revisions.restated_conversions(requests_df, bronze_df).count() == len(
            rates
        )

    # Changes are scanned three times: to summarize months, select those to search and replay them.
    assert (
        count_rows_read(spark, run_restatement) // (len(daily_pulls) * len(rates)) == 3
    )


def test_hot_key_split_uses_exact_monthly_timeline_counts(spark):
    history = {0: {"EUR": 1, "GBP": 1}, 10: {"EUR": 2}, 20: {"EUR": 3, "GBP": 2}}
    pulls = [
        pull(n, rates, at=minutes_after_noon(at))
        for n in (-70, 1)
        for at, rates in history.items()
    ]
    requests = [
        make_request("USD", code, at=minutes_after_noon(at))
        for code in ("EUR", "GBP")
        for at in (5, 6, 15)
    ]
    with mock.patch.object(
        revisions, "split_hot_keys", wraps=ordering.split_hot_keys
    ) as split_spy:
        revisions.restated_conversions(
            make_requests_df(spark, *requests), bronze(spark, *pulls)
        )
    (call,) = (call for call in split_spy.call_args_list if "month" in call.args[1])
    timeline_df, keys, _ = call.args
    assert_same_rows(call.kwargs["counts"], timeline_df.groupBy(keys).count())


@pytest.mark.parametrize("hot_key_rows", [HOT_KEY_ROWS.default, 1])
def test_restatement_handles_nulls_duplicates_and_malformed_payloads(
    spark, configure, hot_key_rows
):
    configure(HOT_KEY_ROWS.key, hot_key_rows)
    # The truncated JSON payload is synthetic test data.
    pulls = [
        pull(1, {"EUR": 1, "GBP": None}, at=minutes_after_noon(0)),
        pull(1, {"EUR": 2}, at=minutes_after_noon(10)),
        pull(2, {"EUR": 3}, at=minutes_after_noon(0)),
        pull(2, '{"rates": {"EU', at=minutes_after_noon(10)),
    ]
    requests = [
        make_request(None, "eur", day(1), minutes_after_noon(5)),
        ("", "EUR", None, None, minutes_after_noon(5)),
        make_request("USD", None, at=minutes_after_noon(5)),
        make_request("USD", "GBP", at=minutes_after_noon(5)),
    ]
    deduplicated_df = conversions.deduplicate_requests(
        frame(spark, schemas.RATE_REQUESTS, with_sequence_numbers(requests) * 2)
    )
    assert collect_sorted(
        revisions.restated_conversions(deduplicated_df, bronze(spark, *pulls))
    ) == [
        (1, day(1), 1.0, 2.0, 10.0, 20.0),
        (2, day(2), 3.0, None, None, None),
    ]
