"""Test the physical plan properties needed to scale to large inputs."""

import math
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrata import Dataset
from fxstrata.operators import ordering, revisions, silver
from fxstrata.operators.joins import as_of, lookup
from fxstrata.queries import catalogue
from fxstrata.session import HOT_KEY_ROWS, TASK_INPUT_BYTES
from fxstrata.sources.files import input_bytes
from tests.builders import bronze, day, minutes_after_noon, pull
from tests.compare import assert_same_rows, collect_sorted


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def eager_skew_handling(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def spread_plan(spark, awkward, plan, configure):
    """Capture a query's plan at a higher partition count and check its results are unchanged."""

    def capture_plan(name: str) -> str:
        expected = collect_sorted(catalogue()[name](spark, str(awkward)))
        file_bytes = (awkward / "raw_rates.parquet").stat().st_size
        bytes_per_task = file_bytes // (spark.sparkContext.defaultParallelism + 9)
        configure(TASK_INPUT_BYTES.key, bytes_per_task)
        result_df = catalogue()[name](spark, str(awkward))
        plan_text = plan(result_df)
        assert (
            f", {math.ceil(file_bytes / bytes_per_task)}), REPARTITION_BY_NUM"
            in plan_text
        )
        assert_same_rows(result_df, expected)
        return plan_text

    return capture_plan


def test_date_filter_is_pushed_down_to_bronze_scan(spark, awkward, plan):
    rates_df = silver.cleaned_rates(Dataset(spark, str(awkward)).read("raw_rates"))
    plan_text = plan(silver.find_rates(rates_df, "2024-01-26"))
    assert "GreaterThanOrEqual(fetch_date,2024-01-26)" in plan_text
    assert "LessThanOrEqual(fetch_date,2024-01-26)" in plan_text


def test_gold_lookup_pushes_only_end_date_down_to_bronze_scan(spark, awkward, plan):
    date_ranges = {"march": {"start_date": "2022-03-01", "end_date": "2022-03-31"}}
    plan_text = plan(catalogue()["gold_range_lookup"](spark, str(awkward), date_ranges))
    assert "LessThanOrEqual(fetch_date,2022-03-31)" in plan_text
    assert "GreaterThanOrEqual(fetch_date" not in plan_text


def test_validating_one_snapshot_prunes_the_bronze_scan(spark, awkward, plan):
    plan_text = plan(catalogue()["validate_one_snapshot"](spark, str(awkward)))
    assert "EqualTo(fetch_date,2024-01-22), EqualTo(base_currency,GBP)" in plan_text


def test_triangle_legs_are_filtered_before_joining_rate_maps(spark, awkward, plan):
    plan_text = plan(catalogue()["triangle_rate_check"](spark, str(awkward)))
    assert re.search(
        r"explode\(rates#\d+\), \[date#\d+, base_currency#\d+\]", plan_text
    )
    assert "LeftSemi" in plan_text


def test_only_unresolved_requests_join_all_months_of_their_pair(spark, awkward, plan):
    with mock.patch.object(
        revisions, "split_hot_keys", wraps=ordering.split_hot_keys
    ) as split_spy:
        catalogue()["restated_conversions"](spark, str(awkward))
    (timeline_df,) = (
        call.args[0] for call in split_spy.call_args_list if "month" in call.args[1]
    )
    plan_text = plan(timeline_df)
    assert (
        plan_text.count("Join ") == 1
        and "NOT exists(recent" in plan_text[plan_text.index("Join ") :]
    )


def test_only_unquoted_requests_look_up_other_pairs(spark, awkward, plan):
    plan_text = plan(catalogue()["convert_amounts_with_fallback"](spark, str(awkward)))
    pushed_filters = re.findall(
        r"Generate inline.*?PushedFilters: (\[.*?\])", plan_text, re.DOTALL
    )
    assert set(pushed_filters) == {"[IsNull(exchange_rate)]"}


@pytest.mark.parametrize(
    "name", ["bronze_high_water_marks", "bronze_audit_counts", "load_delay_report"]
)
def test_bronze_audits_prune_payload_column(spark, awkward, plan, name):
    assert "raw_json" not in plan(catalogue()[name](spark, str(awkward)))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("silver_cleaned_rates", 1),
        ("cross_rates", 1),
        ("feed_normalize", 1),
        ("feed_latest_quotes", 1),
        ("rate_revision_history", 1),
        ("gold_as_known_at", 2),
        ("frozen_rate_runs", 2),
        ("max_drawdown", 2),
        ("smoothed_rate_and_risk", 2),
        ("base_strength_index", 2),
        ("volatility_regimes", 2),
    ],
)
def test_query_parses_payloads_once_with_expected_shuffle_count(
    spark, awkward, plan, name, shuffles
):
    plan_text = plan(catalogue()[name](spark, str(awkward)))
    assert (
        plan_text.count("parseJson"),
        plan_text.count("Exchange hashpartitioning"),
    ) == (1, shuffles)
    assert "Python" not in plan_text and "SinglePartition" not in plan_text


def test_superseded_pulls_are_dropped_before_shuffle(spark, awkward, plan):
    plan_text = plan(catalogue()["silver_cleaned_rates"](spark, str(awkward)))
    assert "WindowGroupLimit" in plan_text[plan_text.index("Exchange") :]


def test_lookup_in_aggregated_table_uses_skew_join(skewed, plan, eager_skew_handling):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


def test_as_of_join_splits_skewed_partition(spark, skewed, plan, eager_skew_handling):
    published_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit(day(1)).alias("date")
    )
    joined_df = as_of(
        skewed.withColumn("requested_date", F.lit(day(2))),
        published_df,
        ["key"],
        "date",
    )
    assert {row.date for row in joined_df.collect()} == {day(1)}
    assert "skew=true" in plan(joined_df)


def test_chunked_scan_matches_plain_window_and_bounds_chunk_size(skewed, configure):
    configure(HOT_KEY_ROWS.key, 2_000)
    # Values are sparse enough that some chunks are all null and must propagate the carried value.
    value = F.when(F.col("id") % 7001 < 3, F.col("id") * 37 % 101)
    df = skewed.withColumn("value", value)
    chunked_df = ordering.split_hot_keys(df, ["key"], ["id"])
    assert (
        chunked_df.groupBy("key", ordering.CHUNK).count().agg(F.max("count")).first()[0]
        < 4_000
    )

    result_df = ordering.scan(
        chunked_df,
        ["key"],
        ["id"],
        last=ordering.last_before(F.col("value")),
        next=ordering.first_after(F.col("value")),
        most=ordering.max_before(F.col("value")),
        most_ahead=ordering.max_after(F.col("value")),
        total=ordering.sum_before(F.col("value")),
    )
    window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "last": F.last("value", ignorenulls=True).over(window.orderBy("id")),
            "next": F.last("value", ignorenulls=True).over(
                window.orderBy(F.desc("id"))
            ),
            "most": F.max("value").over(window.orderBy("id")),
            "most_ahead": F.max("value").over(window.orderBy(F.desc("id"))),
            "total": F.zeroifnull(F.sum("value").over(window.orderBy("id"))),
        }
    )
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)


def test_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "two words 100%"
    spark.range(100, numPartitions=3).write.parquet(str(folder))
    expected_bytes = sum(file.stat().st_size for file in folder.glob("*.parquet"))
    assert input_bytes(spark.read.parquet(str(folder))) == expected_bytes
    assert input_bytes(spark.range(100)) == 0


def test_ewma_windows_share_a_sort_and_partitions_scale_with_input(spread_plan):
    plan_text = spread_plan("smoothed_rate_and_risk")
    assert plan_text[: plan_text.index("Exchange")].count("Sort [") == 2
    assert plan_text.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name", ["rolling_volatility", "max_drawdown"])
def test_indicator_partitions_scale_with_input(spread_plan, name):
    assert spread_plan(name).count("Exchange hashpartitioning") == 2


def test_revision_impact_partitions_scale_with_input(spread_plan):
    assert spread_plan("rate_revision_impact").count("Exchange hashpartitioning") == 2


def test_frozen_runs_avoid_aggregation_and_partitions_scale_with_input(spread_plan):
    plan_text = spread_plan("frozen_rate_runs")
    assert (
        "Aggregate" not in plan_text
        and plan_text[: plan_text.index("Exchange")].count("Sort [") == 1
    )


@pytest.mark.parametrize("name", ["pair_publication_gaps", "rate_spike_outliers"])
def test_anomaly_report_partitions_scale_with_input(spread_plan, name):
    assert spread_plan(name).count("Exchange hashpartitioning") == 2


def test_revision_history_shuffles_once_and_partitions_scale_with_input(spread_plan):
    assert spread_plan("rate_revision_history").count("Exchange hashpartitioning") == 1


def test_revision_history_repartitions_hot_keys_by_chunk(
    spark, awkward, plan, configure
):
    expected = collect_sorted(catalogue()["rate_revision_history"](spark, str(awkward)))
    file_bytes = (awkward / "raw_rates.parquet").stat().st_size
    bytes_per_task = file_bytes // (spark.sparkContext.defaultParallelism + 1)
    configure(TASK_INPUT_BYTES.key, bytes_per_task)
    configure(HOT_KEY_ROWS.key, 1)
    history_df = catalogue()["rate_revision_history"](spark, str(awkward))
    # The materialized chunks also count toward the input size.
    num_partitions = math.ceil(input_bytes(history_df) / bytes_per_task)
    assert re.search(
        rf"chunk#\d+, {num_partitions}\), REPARTITION_BY_NUM", plan(history_df)
    )
    assert_same_rows(history_df, expected)


@pytest.mark.parametrize("name", ["rate_revision_history", "rate_revision_impact"])
def test_version_numbers_and_end_times_share_one_sort(spark, awkward, plan, name):
    plan_text = plan(catalogue()[name](spark, str(awkward)))
    assert len(re.findall(r"Sort \[.*target_currency", plan_text)) == 1


@pytest.mark.parametrize("hot_key_rows", [2_000, 30_000])
def test_lead_non_null_skips_nulls_within_and_across_chunks(
    skewed, configure, hot_key_rows
):
    configure(HOT_KEY_ROWS.key, hot_key_rows)
    df = skewed.withColumn(
        "value", F.when(F.col("id") % 7001 < 3, F.col("id") * 37 % 101)
    )
    chunked_df = ordering.split_hot_keys(df, ["key"], ["id"])
    result_df = ordering.scan(
        chunked_df, ["key"], ["id"], next=ordering.lead_non_null(F.col("value"))
    )
    desc_window = Window.partitionBy("key").orderBy(F.desc("id"))
    next_non_null = F.last("value", True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("next", next_non_null)
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "shares, tasks", [(199, 199), (201, 200), (3200, 200), (3201, 3201)]
)
def test_shuffle_partition_count_is_capped_until_partitions_grow_too_large(
    spark, awkward, plan, shares, tasks
):
    with mock.patch.object(
        ordering, "input_bytes", return_value=shares * TASK_INPUT_BYTES.default
    ):
        history_df = catalogue()["rate_revision_history"](spark, str(awkward))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(history_df)


def test_top_movers_are_limited_before_date_shuffle_and_partitions_scale_with_input(
    spread_plan,
):
    plan_text = spread_plan("daily_top_movers")
    date_shuffle_pos = plan_text.index("Exchange hashpartitioning(date")
    pair_shuffle_pos = plan_text.index("REPARTITION_BY")
    assert "WindowGroupLimit" in plan_text[date_shuffle_pos:pair_shuffle_pos]


@pytest.mark.parametrize("name", ["gold_as_known_at", "average_crossovers"])
def test_gold_metric_partitions_scale_with_input(spread_plan, name):
    assert spread_plan(name).count("Exchange hashpartitioning") == 2


def test_timeline_excludes_months_already_final_at_request_time(spark):
    pulls = [
        pull(day_number, {"EUR": 1.0, "GBP": 2.0}, at=minutes_after_noon(0))
        for day_number in (-70, -40, -10, 1)
    ]
    bronze_df = bronze(
        spark, *pulls, pull(1, {"EUR": 1.5, "GBP": 2.0}, at=minutes_after_noon(10))
    )
    requests = [
        (1, "EUR", 1, 5),
        (2, "EUR", 1, 10),
        (3, "EUR", -40, 5),
        (4, "GBP", 1, 5),
    ]
    requests_df = spark.createDataFrame(
        [
            (request_id, "USD", code, day(day_number), 2.0, minutes_after_noon(minutes))
            for request_id, code, day_number, minutes in requests
        ],
        "request_id long, base_currency string, target_currency string, requested_date date, "
        "amount double, requested_at timestamp",
    )
    with mock.patch.object(
        revisions, "split_hot_keys", wraps=ordering.split_hot_keys
    ) as split_spy:
        restated_df = revisions.restated_conversions(requests_df, bronze_df)
    assert collect_sorted(restated_df) == [(1, day(1), 1.0, 1.5, 2.0, 3.0)]
    (timeline_df,) = (
        call.args[0] for call in split_spy.call_args_list if "month" in call.args[1]
    )
    timeline_rows = collect_sorted(
        timeline_df, "target_currency", "month", "is_request"
    )
    # June had no final rate at the time of the first request, so it may fall back to May.
    assert timeline_rows == [
        ("EUR", month, is_request)
        for month in (day(-30), day(1))
        for is_request in (False, True)
    ]
