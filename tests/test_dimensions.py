from fxstrata import schemas
from fxstrata.operators.dimensions import calendar
from fxstrata.plans import dimensions
from tests.builders import NOON, day, frame
from tests.compare import collect_sorted


def test_calendar_week_starts_on_monday(spark):
    week = collect_sorted(calendar(spark, day(1), day(7)))
    assert week[0] == (day(1), 2026, 6, 1, 0, 1)
    assert [row[4:] for row in week[4:]] == [(4, 1), (5, 0), (6, 0)]


def test_calendar_is_empty_for_reversed_date_range(spark):
    assert calendar(spark, day(3), day(1)).isEmpty()


def test_add_calendar_dates_is_idempotent(store):
    dimensions.add_calendar_dates(store, day(1), day(7))
    dimensions.add_calendar_dates(store, day(1), day(7))
    assert store.calendar.read().count() == 7
    assert len(store.calendar.commits()) == 1


def test_extend_calendar_covers_lookback_and_buffer_and_preserves_edits(spark, store):
    holiday_row = (day(8), 2026, 6, 8, 0, 0)
    store.calendar.append(frame(spark, schemas.DIM_DATES, [holiday_row]))
    dimensions.extend_calendar(store, day(10), lookback_days=5)
    stored_rows = collect_sorted(store.calendar.read())
    assert [row[0] for row in stored_rows] == [
        day(day_number) for day_number in range(5, 41)
    ]
    assert holiday_row in stored_rows


def test_upsert_updates_matching_codes_and_preserves_others(spark, store):
    dimensions.upsert_currencies(store)
    entries = [
        (2, "EUR", "New", None, None),
        (1, "EUR", "Old", "e", "x"),
        (3, "GBP", None, "", ""),
    ]
    updates_df = frame(spark, schemas.CURRENCY_METADATA, entries)
    upserted_rows = collect_sorted(dimensions.upsert_currencies(store, updates_df))
    assert len(upserted_rows) == 5
    assert ("EUR", "New", None, None) in upserted_rows
    assert ("GBP", "British Pound", "£", "United Kingdom") in upserted_rows
    dimensions.upsert_currencies(store, updates_df)
    assert collect_sorted(store.currencies.read()) == upserted_rows


def test_defaults_do_not_overwrite_edits(spark, store):
    edited_row = ("EUR", "Edited", None, None)
    dimensions.upsert_currencies(
        store, frame(spark, schemas.CURRENCY_METADATA, [(1, *edited_row)])
    )
    seeded_rows = collect_sorted(dimensions.upsert_currencies(store))
    assert len(seeded_rows) == 5 and edited_row in seeded_rows
    dimensions.upsert_currencies(store)
    assert store.currencies.version() == 2


def test_sync_inserts_only_missing_codes_and_is_idempotent(spark, store):
    dimensions.upsert_currencies(store)
    currency_lists_df = frame(
        spark, schemas.CURRENCY_LISTS, [(1, '{"EUR": "Other", "JPY": "Yen"}', NOON)]
    )
    first_sync_df = dimensions.sync_currency_list(store, currency_lists_df)
    assert collect_sorted(first_sync_df.filter("source = 'feed'")) == [
        ("JPY", "Yen", None, None, "feed")
    ]
    assert (
        dimensions.sync_currency_list(store, currency_lists_df)
        .filter("source = 'feed'")
        .isEmpty()
    )
    assert collect_sorted(store.currencies.read()) == collect_sorted(
        first_sync_df.drop("source")
    )
