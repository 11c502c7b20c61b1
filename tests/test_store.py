from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from fxstrata import Dataset, RateStore
from fxstrata.plans import dimensions
from fxstrata.plans.append import append_snapshots
from fxstrata.plans.catalog import register_in_catalog
from fxstrata.schemas import BIGINT, STRING, schema
from fxstrata.session import COMPACT_AFTER_MERGES
from fxstrata.sources.scratch import materialize, scratch_folder, scratch_scope
from fxstrata.store import TABLES, VIEWS
from tests.builders import day, frame, make_payload, make_pending_df
from tests.compare import assert_same_rows, collect_sorted
from tests.faults import Stopped, stop_before_commit
from tests.reads import count_rows_read, measure_task_memory

ITEM_SCHEMA = schema(key=BIGINT, value=STRING)
CHANGE_SCHEMA = schema(ITEM_SCHEMA, change_type=STRING)


@pytest.fixture
def items(spark, store):
    table = store.table("items", ITEM_SCHEMA, ["key"])
    table.replace(frame(spark, ITEM_SCHEMA, [(1, "one"), (2, "two"), (3, "three")]))
    return table


def test_empty_tables_and_views_are_queryable(spark, store):
    store.initialize()
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in TABLES + VIEWS] == [
        0
    ] * 5


def test_views_reflect_appends_and_reinitializing_preserves_data(spark, store):
    store.initialize()
    append_snapshots(
        store,
        make_pending_df(spark, *(make_payload(day(n), {"EUR": n}) for n in (2, 3))),
    )
    latest_change_sql = "SELECT max_by(rate_change_pct, date) FROM aggregated_rates"
    assert collect_sorted(spark.sql(latest_change_sql)) == [(50.0,)]
    RateStore(spark, store.root).initialize()
    assert collect_sorted(spark.sql(latest_change_sql)) == [(50.0,)]


def test_store_sql_reflects_appends_from_another_writer(spark, store):
    store.initialize()
    append_snapshots(
        RateStore(spark, store.root),
        make_pending_df(spark, make_payload(day(1), {"EUR": 2})),
    )
    assert store.sql("SELECT * FROM cleaned_rates").count() == 1


def test_views_only_reflect_writes_from_instances_with_same_root(
    spark, store, tmp_path
):
    store.initialize()
    for root, day_number in ((f"file:{store.root}/", 1), (str(tmp_path / "other"), 2)):
        append_snapshots(
            RateStore(spark, root),
            make_pending_df(spark, make_payload(day(day_number), {"EUR": 2})),
        )
    assert collect_sorted(spark.sql("SELECT date FROM cleaned_rates")) == [(day(1),)]


def test_catalog_relations_match_store_in_new_sessions(spark, awkward, tmp_path):
    dataset = Dataset(spark, str(awkward))
    store = RateStore.adopt(dataset, str(tmp_path / "it's"))
    register_in_catalog(store, "published")
    append_snapshots(store, dataset.read("pending_snapshots"))
    dimensions.upsert_currencies(store, dataset.read("currency_metadata"))
    dimensions.sync_currency_list(store, dataset.read("currency_lists"))
    with stop_before_commit("dim_dates"), pytest.raises(Stopped):
        dimensions.extend_calendar(store, day(1))

    store.register_views()
    for name in TABLES + VIEWS:
        catalog_df = spark.newSession().sql(f"SELECT * FROM published.{name}")
        assert catalog_df.dtypes == spark.table(name).dtypes
        assert_same_rows(catalog_df, spark.table(name))


def test_registering_empty_store_then_reregistering_and_dropping_namespace_preserves_data(
    spark, store
):
    def get_row_counts() -> list[int]:
        session = spark.newSession()
        return [
            session.sql(f"SELECT * FROM fresh.{name}").count()
            for name in TABLES + VIEWS
        ]

    register_in_catalog(store, "fresh")
    assert get_row_counts() == [0] * 5
    append_snapshots(store, make_pending_df(spark, make_payload(day(1), {"EUR": 2})))
    spark.sql(
        "CREATE OR REPLACE VIEW fresh.cleaned_rates AS SELECT 1 AS outdated WHERE false"
    )
    register_in_catalog(store, "fresh")
    assert get_row_counts() == [1, 0, 0, 1, 1]
    spark.sql("DROP NAMESPACE fresh CASCADE")
    assert store.raw_rates().count() == 1


def test_validate_checks_latest_snapshot_against_uppercased_untrimmed_codes(
    spark, store
):
    snapshots = make_payload(day(1), {"RUB": 1}), make_payload(
        day(1), {"EUR": 2, "GBP": None, "JPY": 3}
    )
    append_snapshots(store, make_pending_df(spark, *snapshots))
    assert collect_sorted(
        store.validate(day(1), "USD", ["eur", "EUR", " eur", "Gbp", "RUB"])
    ) == [(day(1), "USD", 2, [" EUR", "EUR", "GBP", "RUB"], [" EUR", "GBP", "RUB"], 1)]
    assert collect_sorted(store.validate(day(1), "usd", [])) == [
        (day(1), "usd", 0, [], [], 0)
    ]


def test_adopted_dataset_is_read_in_place_and_persists_across_instances(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, str(awkward))
    root = str(tmp_path / "adopted")
    original_contents = {path: path.read_bytes() for path in awkward.iterdir()}
    append_snapshots(
        RateStore.adopt(dataset, root), make_pending_df(spark, make_payload(day(1), {}))
    )
    assert (
        RateStore(spark, root).raw_rates().count()
        == dataset.read("raw_rates").count() + 1
    )
    assert {path: path.read_bytes() for path in awkward.iterdir()} == original_contents
    with pytest.raises(ValueError, match="not empty"):
        RateStore.adopt(dataset, root)


def test_merges_apply_in_order(spark, items):
    items.merge(
        frame(
            spark,
            CHANGE_SCHEMA,
            [(1, "", "delete"), (2, "b", "update"), (4, "d", "insert")],
        )
    )
    assert collect_sorted(items.read()) == [(2, "b"), (3, "three"), (4, "d")]
    items.merge(
        frame(spark, CHANGE_SCHEMA, [(1, "back", "insert"), (4, None, "delete")])
    )
    assert collect_sorted(items.read()) == [(1, "back"), (2, "b"), (3, "three")]


def test_empty_merge_is_noop(spark, items):
    items.merge(frame(spark, CHANGE_SCHEMA))
    assert items.read().count() == 3


def test_merges_are_compacted_at_threshold_without_deleting_files(
    spark, items, configure
):
    configure(COMPACT_AFTER_MERGES.key, 2)
    original_df = items.read()
    items.upsert(frame(spark, ITEM_SCHEMA, [(1, "a")]))
    assert items.superseded() == []
    items.upsert(frame(spark, ITEM_SCHEMA, [(2, "b")]))
    assert collect_sorted(items.read()) == [(1, "a"), (2, "b"), (3, "three")]
    assert len(items.superseded()) == 3
    assert not any(
        old_path in file
        for old_path in items.superseded()
        for file in items.read().inputFiles()
    )
    assert collect_sorted(original_df)[0] == (1, "one")


def test_interrupted_write_leaves_table_intact(spark, items):
    with stop_before_commit("items"), pytest.raises(Stopped):
        items.replace(frame(spark, ITEM_SCHEMA, [(9, "nine")]))
    assert items.read().count() == 3


def test_append_based_on_stale_version_is_rejected(spark, store):
    log = store.log("log", ITEM_SCHEMA)
    version = log.version()
    log.append(frame(spark, ITEM_SCHEMA, [(1, "rival")]))
    with pytest.raises(RuntimeError, match="another job"):
        log.append(frame(spark, ITEM_SCHEMA, [(1, "late")]), after=version)
    assert collect_sorted(log.read()) == [(1, "rival")]


def test_tag_must_be_valid_directory_name(spark, items):
    with pytest.raises(ValueError, match="tag"):
        items.replace(frame(spark, ITEM_SCHEMA), "../elsewhere")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_partitioned_materialization_enables_partition_pruning(spark):
    df = spark.range(100).selectExpr("id", "nullif(id, 99) % 10 = 0 AS is_round")
    materialized_df = materialize(df, apart="is_round")
    assert_same_rows(materialized_df, df)
    assert count_rows_read(spark, materialized_df.filter("is_round").collect) == 10
    assert materialize(df.limit(0), apart="is_round").filter("is_round").isEmpty()


def test_partitioned_materialization_avoids_sort_and_preserves_session_config(spark):
    df = spark.range(100).selectExpr("id", "id % 2 = 0 AS is_even")
    assert measure_task_memory(spark, lambda: materialize(df, apart="is_even")) == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")
