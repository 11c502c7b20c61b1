import pytest

from fxstrata import RateStore
from fxstrata.operators import loads
from fxstrata.operators.settings import backfill_spans
from fxstrata.plans import loading
from fxstrata.plans.journal import Journal
from fxstrata.sources.landing import Landing
from tests.builders import (
    NOON,
    make_body,
    day,
    minutes_after_noon,
    make_response,
    make_responses_df,
    make_settings_df,
)
from tests.compare import collect_sorted
from tests.faults import Stopped, stop_before_commit
from tests.reads import count_rows_read


def make_poll_response(
    day_number: int, rates: dict, answered_for: str = "USD"
) -> tuple:
    return make_response(make_body(day(day_number), rates, answered_for))


def make_dated_response(requested_day: int, returned_day: int | None = None) -> tuple:
    return make_response(
        make_body(day(returned_day or requested_day), {"EUR": requested_day}),
        asked=day(requested_day),
    )


def daily(spark, store, *landed, run_date=day(3)):
    outcomes_df = loading.run_daily_load(
        store, make_responses_df(spark, *landed), make_settings_df(spark), run_date
    )
    return collect_sorted(outcomes_df)


def test_daily_load_initializes_empty_store_and_validates_rates(spark, store):
    outcome = daily(
        spark,
        store,
        make_poll_response(1, {}),
        make_poll_response(2, {"EUR": 0.9, "GBP": None, "JPY": 150}),
    )
    assert outcome == [("USD", "loaded", day(2), None, 2, ["GBP", "RUB", "UZS"], 1)]
    assert store.calendar.read().count() == 761
    gold_df = spark.sql(
        "SELECT target_currency, target_currency_name, year FROM aggregated_rates"
    )
    assert collect_sorted(gold_df) == [("EUR", "Euro", 2026), ("JPY", None, 2026)]


def test_same_day_revision_is_skipped_without_extending_calendar(spark, store):
    daily(spark, store, make_poll_response(2, {"EUR": 0.9}))
    outcome = daily(
        spark, store, make_poll_response(2, {"EUR": 0.95}), run_date=day(20)
    )
    assert outcome == [("USD", "no_new_data", day(2), day(2), None, None, None)]
    assert collect_sorted(store.cleaned_rates(), "exchange_rate") == [(0.9,)]
    assert store.calendar.read().count() == 761


def test_failed_poll_does_not_fall_back_to_earlier_poll(spark, store):
    outcome = daily(
        spark,
        store,
        make_poll_response(2, {"EUR": 0.9}),
        make_response(None, error="HTTP 503"),
    )
    assert outcome == [("USD", "error", None, None, None, None, None)]
    assert store.raw_rates().isEmpty()


def test_response_with_mismatched_base_is_appended_once(spark, store):
    response = make_poll_response(2, {"EUR": 0.9}, answered_for="usd")
    assert [daily(spark, store, response)[0][1] for _ in range(2)] == [
        "loaded",
        "no_new_data",
    ]
    assert collect_sorted(store.raw_rates(), "base_currency") == [("usd",)]


def test_load_advances_high_water_mark_of_stored_base(spark, store):
    responses_df = make_responses_df(
        spark, make_response(make_body(day(2), {"EUR": 0.9}, "USD"), base="usd")
    )
    loading.run_daily_load(
        store, responses_df, make_settings_df(spark, ("usd", None, None)), day(3)
    )
    (outcome,) = daily(spark, store, make_poll_response(1, {"EUR": 0.8}))
    assert outcome[:4] == ("USD", "no_new_data", day(1), day(2))


def test_journal_persists_outcomes_of_each_run(spark, store):
    responses_df = make_responses_df(
        spark,
        make_response(make_body(day(1), {"EUR": 1, "GBP": None}), asked=day(1)),
        make_response(None, day(2), error="HTTP 500"),
        make_response(make_body(day(3), {"EUR": 1}, "usd"), asked=day(3)),
        make_poll_response(2, {"RUB": 0, "UZS": 2}),
    )
    loading.run_backfill(
        store, responses_df, make_settings_df(spark), day(3), 2, loaded_at=NOON
    )
    for loaded_at in (minutes_after_noon(1), minutes_after_noon(2)):
        loading.run_daily_load(
            store, responses_df, make_settings_df(spark), day(3), loaded_at=loaded_at
        )

    journal = Journal(RateStore(spark.newSession(), store.root))
    assert collect_sorted(journal.outcomes().drop("base_currency", "actual_date")) == [
        ("backfill", NOON, day(1), "loaded", None, None, 1, ["GBP"], ["RUB", "UZS"]),
        ("backfill", NOON, day(2), "error", None, "HTTP 500", None, None, None),
        ("backfill", NOON, day(3), "loaded", None, None, 1, [], ["GBP", "RUB", "UZS"]),
        (
            "daily",
            minutes_after_noon(1),
            day(2),
            "loaded",
            day(1),
            None,
            1,
            ["RUB"],
            ["EUR", "GBP"],
        ),
        (
            "daily",
            minutes_after_noon(2),
            day(2),
            "no_new_data",
            day(2),
            None,
            None,
            None,
            None,
        ),
    ]
    assert collect_sorted(journal.tallies()) == [("backfill", NOON, "USD", 2, 2, 0, 1)]


@pytest.mark.parametrize("table", ["dim_dates", "raw_rates"])
def test_interrupted_daily_load_recovers_on_rerun(spark, store, table):
    with stop_before_commit(table), pytest.raises(Stopped):
        daily(spark, store, make_poll_response(2, {"EUR": 0.9}))
    assert daily(spark, store, make_poll_response(2, {"EUR": 0.9}))[0][1] == "loaded"
    assert (store.raw_rates().count(), store.calendar.read().count()) == (1, 761)
    assert collect_sorted(Journal(store).outcomes(), "status") == [("loaded",)]


def test_backfill_skips_weekends_and_holidays_and_can_be_rerun(spark, store):
    responses_df = make_responses_df(
        spark,
        make_dated_response(1),
        make_dated_response(2),
        make_dated_response(3, 2),
        make_dated_response(4),
        make_dated_response(5),
        make_dated_response(6),
    )
    for loaded_at in (NOON, minutes_after_noon(5)):
        outcomes_df = loading.run_backfill(
            store, responses_df, make_settings_df(spark), day(7), 6, loaded_at=loaded_at
        )
        counts_df = loads.count_backfill_outcomes(
            outcomes_df, backfill_spans(make_settings_df(spark), 6)
        )
        assert collect_sorted(counts_df) == [("USD", 6, 4, 3, 0)]
        assert collect_sorted(store.cleaned_rates(), "exchange_rate") == [
            (1.0,),
            (2.0,),
            (4.0,),
            (5.0,),
        ]
    holidays_df = outcomes_df.filter("actual_date IS NOT NULL")
    assert collect_sorted(holidays_df, "date", "actual_date") == [(day(3), day(2))]
    assert store.raw_rates().select("id").distinct().count() == 8
    assert store.calendar.read().count() == 37


def test_backfill_continues_after_failed_dates(spark, store):
    responses_df = make_responses_df(
        spark,
        make_response(None, day(1), error="HTTP 500"),
        make_response("[]", day(2)),
        make_response(make_body(day(3), {"EUR": 1}, base=""), day(3)),
        make_dated_response(5),
    )
    outcomes_df = loading.run_backfill(
        store, responses_df, make_settings_df(spark, ("USD", None, 4)), day(5)
    )
    assert [
        row[1:] for row in collect_sorted(outcomes_df, "date", "status", "error")
    ] == [
        ("error", "HTTP 500"),
        ("error", "malformed"),
        ("error", "bad_base"),
        ("error", "no_response"),
        ("loaded", None),
    ]


def test_build_quarantines_invalid_records_and_is_idempotent(spark, store, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    responses = [
        make_dated_response(1),
        make_dated_response(3, 2),
        make_dated_response(6),
        make_poll_response(2, {"EUR": 3}),
        make_response("[]"),
    ]
    landing.land(make_responses_df(spark, *responses))
    landing.land(make_responses_df(spark, *responses))
    # The truncated line and the record with missing fields are synthetic test data.
    (tmp_path / "landing" / "torn.json").write_text(
        '{"arrival_seq": 9, "requ\n{"body": "x"}\n'
    )

    for _ in range(2):
        gold_df = loading.build_from_landing(landing.folder, store, NOON)
        assert collect_sorted(
            gold_df, "date", "exchange_rate", "rate_change_pct", "load_timestamp"
        ) == [
            (day(1), 1.0, None, NOON),
            (day(2), 3.0, 200.0, NOON),
        ]
        assert collect_sorted(
            loading.rejected_responses(store).read(), "reason", "body"
        ) == [
            ("malformed", "[]"),
            ("unreadable_line", '{"arrival_seq": 9, "requ'),
            ("unreadable_line", '{"body":"x"}'),
        ]
        assert store.raw_rates().count() == 2


def test_build_scans_validated_responses_once(spark, store, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    responses = [make_dated_response(1), make_response("[]")] * 1000
    landing.land(make_responses_df(spark, *responses))
    rows_read = count_rows_read(
        spark, lambda: loading.build_from_landing(landing.folder, store, NOON)
    )
    # Landing files account for two scans: one for records and one for unreadable lines.
    assert rows_read // len(responses) == 3


def test_build_assigns_ids_starting_at_first_loaded_response(spark, store, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    responses_df = make_responses_df(
        spark,
        make_response(None),
        make_dated_response(3, 2),
        make_dated_response(1),
        make_response(""),
        make_dated_response(2),
    )
    landing.land(responses_df.union(responses_df))
    loading.build_from_landing(landing.folder, store, NOON)
    assert collect_sorted(store.bronze.read(), "id", "arrival_seq") == [(1, 3), (3, 5)]
    assert collect_sorted(
        loading.rejected_responses(store).read(), "arrival_seq", "body", "reason"
    ) == [
        (1, None, "malformed"),
        (4, "", "malformed"),
    ]


def test_build_leaves_store_empty_when_all_responses_are_skipped(
    spark, store, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.land(
        make_responses_df(spark, make_dated_response(3, 2), make_dated_response(6))
    )
    assert loading.build_from_landing(landing.folder, store, NOON).isEmpty()
    assert loading.rejected_responses(store).read().isEmpty()


def test_build_rejects_store_with_existing_bronze_rows(spark, store, tmp_path):
    daily(spark, store, make_poll_response(2, {"EUR": 0.9}))
    with pytest.raises(ValueError, match="already holds pulls"):
        loading.build_from_landing(str(tmp_path), store)
