import datetime as dt
import json

import pytest

from fxstrata import Dataset, RateStore, schemas
from fxstrata.operators.bronze import (
    check_snapshots,
    high_water_marks,
    filter_as_of,
    load_lag,
)
from fxstrata.plans.append import append_snapshots, import_dataset, rejected_snapshots
from tests.builders import (
    NOON,
    bronze,
    day,
    frame,
    minutes_after_noon,
    with_sequence_numbers,
    make_payload,
    make_pending_df,
    pull,
    make_settings_df,
    write_dataset,
)
from tests.compare import collect_sorted


def test_append_stores_full_payload(spark, store):
    payload = make_payload(day(1), {"EUR": 0.93, "GBP": None})
    append_snapshots(store, make_pending_df(spark, payload), NOON)
    assert collect_sorted(store.raw_rates()) == [(1, day(1), "USD", payload, NOON)]


def test_reloading_date_appends_without_modifying_existing_rows(spark, store):
    append_snapshots(
        store, make_pending_df(spark, make_payload(day(1), {"EUR": 0.90})), NOON
    )
    (original_row,) = collect_sorted(store.raw_rates())
    append_snapshots(
        store, make_pending_df(spark, make_payload(day(1), {"EUR": 0.93})), NOON
    )
    stored_rows = collect_sorted(store.raw_rates())
    assert len(stored_rows) == 2 and original_row in stored_rows
    assert collect_sorted(store.cleaned_rates(), "exchange_rate") == [(0.93,)]


def test_new_ids_follow_snapshot_seq_and_exceed_existing_ids(spark, tmp_path):
    dataset = write_dataset(
        tmp_path / "data", raw_rates=with_sequence_numbers([pull(1, {})], first=700)
    )
    store = RateStore.adopt(Dataset(spark, str(dataset)), str(tmp_path / "store"))
    append_snapshots(store, make_pending_df(spark, None))
    pending_rows = [(seq, make_payload(day(2), {})) for seq in (40, -3, 7)]
    report = append_snapshots(
        store, frame(spark, schemas.PENDING_SNAPSHOTS, pending_rows)
    )
    ids = [row.id for row in report.orderBy("snapshot_seq").collect()]
    assert 700 < ids[0] < ids[1] < ids[2]


def test_append_defaults_inserted_at_to_current_time(spark, store):
    append_snapshots(store, make_pending_df(spark, make_payload(day(1), {})))
    ((inserted_at,),) = collect_sorted(store.raw_rates(), "inserted_at")
    assert abs(
        dt.datetime.now(dt.UTC).replace(tzinfo=None) - inserted_at
    ) < dt.timedelta(minutes=5)


def test_payload_validation_requires_only_valid_date_and_base(spark):
    # The malformed payloads are synthetic test data.
    expected_statuses = {
        None: "not_object",
        "[]": "not_object",
        make_payload(day(1), {})[:-1]: "not_object",
        make_payload(day(1), {}) + " and more": "not_object",
        json.dumps({"rates": {"EUR": 1}}): "bad_date",
        make_payload("soon", {}): "bad_date",
        make_payload("2026-02-30", {}): "bad_date",
        make_payload("2026-6-1", {}): "bad_date",
        make_payload("0000-01-01", {}): "bad_date",
        make_payload(day(1), {}, ""): "bad_base",
        make_payload(day(1), {}, 840): "bad_base",
        make_payload(day(1), [1, 2], " usd "): "appended",
    }
    validated_df = check_snapshots(make_pending_df(spark, *expected_statuses))
    assert dict(collect_sorted(validated_df, "payload", "status")) == expected_statuses


def test_rejected_payloads_are_quarantined(spark, store):
    append_snapshots(store, make_pending_df(spark, make_payload(day(1), {}), "[]"))
    assert collect_sorted(rejected_snapshots(store).read()) == [(2, "not_object", "[]")]
    assert store.raw_rates().count() == 1


def test_strict_append_raises_before_writing(spark, store):
    batch_df = make_pending_df(
        spark, make_payload(day(1), {}), json.dumps({"rates": {"EUR": 0.9}})
    )
    with pytest.raises(ValueError, match="bad_date"):
        append_snapshots(store, batch_df, strict=True)
    assert store.bronze.commits() == rejected_snapshots(store).commits() == []


def test_named_batch_append_is_idempotent(spark, store):
    batch_df = make_pending_df(spark, make_payload(day(1), {}), None)
    first_report = collect_sorted(
        append_snapshots(store, batch_df, NOON, batch="fixes")
    )
    assert (
        collect_sorted(
            append_snapshots(store, batch_df, minutes_after_noon(5), batch="fixes")
        )
        == first_report
    )
    assert store.raw_rates().count() == rejected_snapshots(store).read().count() == 1


def test_append_deduplicates_redelivered_records(spark, store):
    batch_df = make_pending_df(
        spark, make_payload(day(1), {}), make_payload(day(1), {})
    )
    append_snapshots(store, batch_df.union(batch_df))
    assert collect_sorted(store.raw_rates(), "id") == [(1,), (2,)]


def test_import_rejects_non_empty_store(spark, store, awkward):
    append_snapshots(store, make_pending_df(spark, make_payload(day(1), {})))
    with pytest.raises(ValueError, match="already holds data"):
        import_dataset(store, Dataset(spark, str(awkward)))


def test_high_water_mark_is_latest_date_per_base_regardless_of_payload(spark):
    bronze_df = bronze(
        spark,
        pull(1, {"EUR": 1}),
        pull(3, "{"),
        pull(2, {"EUR": 1}),
        pull(5, {}, "EUR"),
    )
    assert collect_sorted(high_water_marks(bronze_df)) == [
        ("EUR", day(5)),
        ("USD", day(3)),
    ]


def test_base_without_pulls_has_null_high_water_mark(spark):
    assert collect_sorted(load_lag(bronze(spark), make_settings_df(spark), day(9))) == [
        ("USD", None, None)
    ]


def test_as_of_filter_includes_cutoff_timestamp(spark):
    bronze_df = bronze(
        spark, pull(1, {}, at=NOON), pull(1, {}, at=minutes_after_noon(0.1))
    )
    cutoff = dt.datetime(2026, 6, 30, 17, tzinfo=dt.timezone(dt.timedelta(hours=5)))
    assert collect_sorted(filter_as_of(bronze_df, cutoff), "id") == [(1,)]
