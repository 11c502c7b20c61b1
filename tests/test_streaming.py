"""Verify that streaming results match batch results regardless of batching, input order and restarts."""

import random
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from fxstrata import Dataset, RateStore, schemas
from fxstrata.operators import bronze, silver
from fxstrata.plans.append import append_snapshots, rejected_snapshots
from fxstrata.sources.landing import Landing
from fxstrata.streaming import ingest, monitoring, serving
from fxstrata.streaming.runner import STATE_PARTITIONS
from tests.awkward import RUN_TIME, generate_edge_case_tables
from tests.builders import (
    make_body,
    day,
    frame,
    minutes_after_noon,
    with_sequence_numbers,
    make_payload,
    make_pending_df,
    pull,
    make_response,
    make_settings_df,
    write_dataset,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    run_reference_sql,
)
from tests.faults import stop_after_commit, stop_before_commit

TABLES = generate_edge_case_tables()


def split_into_thirds(rows: list[tuple]) -> list[list[tuple]]:
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def make_shuffled_batches(table: str) -> list[list[tuple]]:
    return split_into_thirds(random.Random(1).sample(TABLES[table], len(TABLES[table])))


def run_batches_with_restarts(
    batches, write_batch: Callable, start_query: Callable[[], StreamingQuery], fault
) -> None:
    """Restart the stream for each batch, injecting one failure while the second is being processed."""
    for batch_index, batch in enumerate(batches):
        write_batch(batch)
        if batch_index == 1:
            with fault, pytest.raises(StreamingQueryException, match="Stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure(STATE_PARTITIONS, 2)


@pytest.fixture
def dataset(spark, awkward):
    return Dataset(spark, str(awkward))


@pytest.fixture
def filled(dataset, tmp_path):
    return RateStore.adopt(dataset, str(tmp_path / "filled"))


@pytest.fixture
def growing(spark, tmp_path):
    """Return a store seeded with some pulls, batches of the remaining pulls, and a function to append them."""
    first_batch, *remaining_batches = make_shuffled_batches("raw_rates")
    source_dir = write_dataset(
        tmp_path / "origin", **(TABLES | {"raw_rates": first_batch[:100]})
    )
    store = RateStore.adopt(Dataset(spark, str(source_dir)), str(tmp_path / "growing"))

    def write_batch(rows):
        store.bronze.append(frame(spark, schemas.TRACED_RAW_RATES, rows))

    return store, [first_batch[100:], *remaining_batches], write_batch


def create_landing_and_writer(
    spark, base_dir: Path, table: str
) -> tuple[Landing, Callable]:
    landing = Landing(spark, str(base_dir / "landing"), table)
    return landing, lambda rows: landing.land(
        frame(spark, schemas.INPUT_TABLES[table], rows)
    )


def test_polls_load_exactly_once(spark, awkward, dataset, filled, tmp_path):
    landing, write_batch = create_landing_and_writer(spark, tmp_path, "feed_responses")
    batches = split_into_thirds(sorted(set(TABLES["feed_responses"])))
    batches[2] += batches[0]

    def start_query():
        inputs = landing.stream(), dataset.read("load_settings")
        return ingest.start_poll_ingest(filled, *inputs, clock=lambda: RUN_TIME)

    run_batches_with_restarts(
        batches, write_batch, start_query, stop_after_commit("poll_outcomes")
    )
    outcomes_df = ingest.poll_outcomes(filled).read()
    assert_matches_sql(
        outcomes_df.select(outcomes_df.columns[:5]), "scheduled_ingest_stream", awkward
    )
    loaded_df = outcomes_df.filter("status = 'loaded'")
    appended_df = filled.bronze.read().filter("arrival_seq IS NOT NULL")
    assert (
        collect_sorted(appended_df, "arrival_seq")
        == collect_sorted(loaded_df, "arrival_seq")
        != []
    )
    assert loaded_df.filter(
        "rows_in_silver IS NULL OR missing_currencies IS NULL"
    ).isEmpty()
    assert filled.calendar.read().count() == 762


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_poll_keeps_loaded_status_on_failure_before_or_after_commit(
    spark, store, tmp_path, stop
):
    landing, write_batch = create_landing_and_writer(spark, tmp_path, "feed_responses")
    polls = with_sequence_numbers(
        make_response(make_body(day(day_number), {"EUR": 1}))
        for day_number in (1, 2, 2)
    )
    run_batches_with_restarts(
        [[poll] for poll in polls],
        write_batch,
        lambda: ingest.start_poll_ingest(
            store, landing.stream(), make_settings_df(spark)
        ),
        stop("raw_rates"),
    )
    assert collect_sorted(
        ingest.poll_outcomes(store).read(), "arrival_seq", "status", "bronze_date"
    ) == [
        (1, "loaded", None),
        (2, "loaded", day(1)),
        (3, "no_new_data", day(2)),
    ]
    assert collect_sorted(store.raw_rates(), "id", "fetch_date") == [
        (1, day(1)),
        (2, day(2)),
    ]


def test_keeps_last_submitted_revision_regardless_of_arrival_order(
    spark, awkward, filled, tmp_path
):
    landing, write_batch = create_landing_and_writer(
        spark, tmp_path, "pending_snapshots"
    )
    run_batches_with_restarts(
        make_shuffled_batches("pending_snapshots"),
        write_batch,
        lambda: ingest.start_revision_ingest(filled, landing.stream()),
        stop_after_commit("raw_rates"),
    )
    latest_rates_df = silver.explode_rates(
        bronze.get_latest_pulls(filled.bronze.read()), "snapshot_seq"
    )
    assert_matches_sql(
        latest_rates_df.drop("load_timestamp"), "stream_revision_append", awkward
    )
    assert spark.table("aggregated_rates").count() == latest_rates_df.count()

    expected_statuses = collect_sorted(
        run_reference_sql("bronze_append", awkward).select(["snapshot_seq", "status"])
    )
    appended_df = filled.bronze.read().filter("snapshot_seq IS NOT NULL")
    actual_statuses = [
        (seq, "appended") for (seq,) in collect_sorted(appended_df, "snapshot_seq")
    ]
    actual_statuses += collect_sorted(
        rejected_snapshots(filled).read(), "snapshot_seq", "status"
    )
    assert_same_rows(actual_statuses, expected_statuses)
    assert (
        filled.raw_rates().select("id").distinct().count() == filled.raw_rates().count()
    )


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    spark, store, tmp_path, monkeypatch
):
    for run_number in (1, 2):
        run_dir = tmp_path / str(run_number)
        monkeypatch.setattr(store, "stream_checkpoint", f"{run_dir}/{{}}".format)
        landing, write_batch = create_landing_and_writer(
            spark, run_dir, "pending_snapshots"
        )
        write_batch([(run_number, make_payload(day(run_number), {}))] * 2)
        ingest.start_revision_ingest(store, landing.stream()).awaitTermination()
    assert collect_sorted(store.raw_rates(), "fetch_date") == [(day(1),), (day(2),)]


def test_gold_is_current_after_every_batch(awkward, growing):
    store, batches, write_batch = growing

    def check_gold_and_write_batch(rows):
        if store.gold.commits():
            assert_same_rows(store.gold.read(), store.aggregated_rates(), tolerance=0)
        write_batch(rows)

    fault = stop_after_commit("gold")
    run_batches_with_restarts(
        batches,
        check_gold_and_write_batch,
        lambda: serving.start_gold_upkeep(store),
        fault,
    )
    assert_matches_sql(store.gold.read(), "stream_gold_upkeep", awkward)


def test_gold_processes_backlog_one_file_per_trigger(spark, store):
    for day_number, rates in (
        (2, {"EUR": 2, "GBP": 1}),
        (1, {"EUR": 1}),
        (2, {"EUR": 3}),
    ):
        append_snapshots(
            store,
            make_pending_df(spark, make_payload(day(day_number), rates)),
            minutes_after_noon(0),
        )
    serving.start_gold_upkeep(store, maxFilesPerTrigger=1).awaitTermination()
    assert len(store.gold.commits()) == 3
    changes = collect_sorted(store.gold.read(), "date", "rate_change_pct")
    assert changes == [(day(1), None), (day(2), 200.0)]


def test_latest_snapshots_recover_after_restarts(awkward, growing):
    store, batches, write_batch = growing
    fault = stop_after_commit("latest_board")
    run_batches_with_restarts(
        batches, write_batch, lambda: serving.start_latest_board(store), fault
    )
    assert_matches_sql(
        serving.latest_board(store).read(), "stream_latest_board", awkward
    )


def test_load_runs_recover_after_restarts(awkward, growing):
    store, batches, write_batch = growing
    fault = stop_after_commit("load_runs")
    run_batches_with_restarts(
        batches, write_batch, lambda: monitoring.start_load_runs(store), fault
    )
    assert_matches_sql(
        monitoring.stored_load_runs(store).read(), "stream_load_runs", awkward
    )


def test_late_arriving_pull_merges_two_load_runs(spark, store):
    def append_and_collect_runs(*minutes):
        for minute in minutes:
            append_snapshots(
                store,
                make_pending_df(spark, make_payload(day(1), {})),
                minutes_after_noon(minute),
            )
        monitoring.start_load_runs(store).awaitTermination()
        return collect_sorted(
            monitoring.stored_load_runs(store).read(), "started_at", "ended_at", "pulls"
        )

    assert append_and_collect_runs(0, 60) == [
        (minutes_after_noon(0), minutes_after_noon(0), 1),
        (minutes_after_noon(60), minutes_after_noon(60), 1),
    ]
    assert append_and_collect_runs(30) == [
        (minutes_after_noon(0), minutes_after_noon(60), 3)
    ]


def test_feed_health_does_not_double_count(spark, awkward, store, tmp_path):
    landing, write_batch = create_landing_and_writer(spark, tmp_path, "feed_responses")
    run_batches_with_restarts(
        make_shuffled_batches("feed_responses"),
        write_batch,
        lambda: monitoring.start_feed_health(store, landing.stream()),
        stop_after_commit("feed_health"),
    )
    assert_matches_sql(
        monitoring.feed_health(store).read(), "stream_feed_health", awkward
    )


def test_each_alert_is_written_once(spark, awkward, dataset, store, tmp_path):
    landing, write_batch = create_landing_and_writer(spark, tmp_path, "feed_responses")
    settings_df = dataset.read("load_settings")
    run_batches_with_restarts(
        make_shuffled_batches("feed_responses"),
        write_batch,
        lambda: monitoring.start_quality_alerts(store, landing.stream(), settings_df),
        stop_after_commit("quality_alerts"),
    )
    assert_matches_sql(
        monitoring.quality_alerts(store).read(), "stream_quality_alerts", awkward
    )


def test_conversion_totals_count_each_request_once(spark, awkward, filled, tmp_path):
    landing, write_batch = create_landing_and_writer(spark, tmp_path, "rate_requests")
    run_batches_with_restarts(
        make_shuffled_batches("rate_requests"),
        write_batch,
        lambda: serving.start_conversion_totals(filled, landing.stream()),
        stop_after_commit("conversion_totals"),
    )
    totals_df = serving.conversion_totals(filled).read()
    assert_matches_sql(totals_df, "stream_conversion_totals", awkward)


def test_later_batches_do_not_read_old_bronze_files(spark, tmp_path):
    source_dir = write_dataset(
        tmp_path / "origin", raw_rates=with_sequence_numbers([pull(1, {"EUR": 2})])
    )
    store = RateStore.adopt(Dataset(spark, str(source_dir)), str(tmp_path / "store"))
    poll_landing, write_polls = create_landing_and_writer(
        spark, tmp_path / "polls", "feed_responses"
    )
    request_landing, write_requests = create_landing_and_writer(
        spark, tmp_path / "requests", "rate_requests"
    )
    for seq in (1, 2):
        write_polls([(seq, *make_response(make_body(day(1), {"EUR": 3})))])
        ingest.start_poll_ingest(
            store, poll_landing.stream(), make_settings_df(spark)
        ).awaitTermination()
        write_requests([(seq, "USD", "EUR", None, Decimal(10), minutes_after_noon(0))])
        serving.start_conversion_totals(
            store, request_landing.stream()
        ).awaitTermination()
        # Deliberately corrupt the file so that any subsequent read fails.
        (source_dir / "raw_rates.parquet").write_text("not Parquet")

    assert (
        collect_sorted(ingest.poll_outcomes(store).read(), "status")
        == [("no_new_data",)] * 2
    )
    assert collect_sorted(
        serving.conversion_totals(store).read(), "converted_total"
    ) == [(40.0,)]


def test_running_stream_processes_new_appends(spark, store):
    query = serving.start_latest_board(store, every="200 milliseconds")
    try:
        for day_number in (2, 1):
            append_snapshots(
                store,
                make_pending_df(
                    spark, make_payload(day(day_number), {"EUR": day_number})
                ),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    rows = collect_sorted(
        serving.latest_board(store).read(), "fetch_date", "rates", "pulls"
    )
    assert rows == [(day(2), [2.0], 2)]


def test_state_partition_count_is_independent_of_batch_shuffle_partitions(
    spark, filled
):
    query = serving.start_latest_board(filled)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
