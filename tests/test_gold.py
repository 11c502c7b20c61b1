import pytest
from pyspark.sql import functions as F

from fxstrata import schemas
from fxstrata.functions.series import fast_round
from fxstrata.operators import gold
from fxstrata.operators.dimensions import calendar, seed_metadata
from fxstrata.operators.silver import cleaned_rates
from fxstrata.queries.layers import gold_range_lookup, latest_rates_summary
from fxstrata.session import BROADCAST_KEYS
from tests.builders import bronze, day, frame, pull, make_rate_series, silver
from tests.compare import collect_sorted


@pytest.fixture
def no_dimensions(spark):
    return frame(spark, schemas.DIM_CURRENCIES), frame(spark, schemas.DIM_DATES)


def collect_metric(rates_df, metric_name: str) -> list:
    return [
        value
        for _, value in collect_sorted(gold.with_metrics(rates_df), "date", metric_name)
    ]


def test_rate_change_is_percentage_and_null_for_first_row(spark):
    changes = collect_metric(
        silver(spark, make_rate_series([0.90, 0.99, 0.33])), "rate_change_pct"
    )
    assert changes == [None, 10.0, -66.6667]


def test_rate_change_uses_previous_valid_rate(spark):
    bronze_df = bronze(
        spark, pull(1, {"EUR": 1.0}), pull(2, {"EUR": None}), pull(3, {"EUR": 1.1})
    )
    assert collect_metric(cleaned_rates(bronze_df), "rate_change_pct") == [None, 10.0]


def test_moving_average_uses_up_to_seven_rows(spark):
    assert collect_metric(
        silver(spark, make_rate_series([1, 2, 3])), "seven_day_avg"
    ) == [1.0, 1.5, 2.0]
    week_df = silver(spark, make_rate_series(1 + tenths / 10 for tenths in range(7)))
    assert collect_metric(week_df, "seven_day_avg")[-1] == 1.3


def test_moving_average_window_counts_rows_not_days(spark):
    weekdays = [1, 2, 3, 4, 5, 8, 9, 10]
    rates = [
        (day(day_number), "USD", "EUR", float(rate))
        for rate, day_number in enumerate(weekdays, 1)
    ]
    assert collect_metric(silver(spark, rates), "seven_day_avg")[-1] == 5.0


def test_metrics_round_half_away_from_zero(spark):
    changes = collect_metric(
        silver(spark, make_rate_series([128, 129, 128, 127])), "rate_change_pct"
    )
    assert (changes[1], changes[3]) == (0.7813, -0.7813)
    assert collect_metric(
        silver(spark, make_rate_series([1 / 128])), "seven_day_avg"
    ) == [0.007813]


@pytest.mark.parametrize("places", [4, 6])
def test_fast_round_matches_builtin_round(spark, places):
    magnitude = F.pow(F.lit(10.0), F.col("id") % 30 - 10)
    near_half = (F.col("id") - 50_000 + 0.5) / 10**places
    values_df = spark.range(100_000).select(
        F.explode(F.array(F.randn(1) * magnitude, near_half))
    )
    actual = fast_round(F.col("col"), places)
    expected = F.round("col", places)
    assert values_df.filter(actual.cast("string") != expected.cast("string")).isEmpty()


def test_dimension_attributes_are_joined_and_null_when_unmatched(spark):
    rates_df = silver(
        spark, [(day(6), "USD", "EUR", 0.93), (day(8), "USD", "eur", 0.93)]
    )
    gold_df = gold.aggregated_rates(
        rates_df, seed_metadata(spark), calendar(spark, day(1), day(7))
    )
    assert gold_df.columns == schemas.AGGREGATED_RATES.names
    assert [row[6:13] for row in collect_sorted(gold_df)] == [
        ("Euro", "€", "Eurozone", 2026, 6, 6, 0),
        (None,) * 7,
    ]


def test_range_lookup_metrics_include_earlier_history(spark, no_dimensions):
    gold_df = gold.aggregated_rates(
        silver(spark, make_rate_series([1, 2, 3, 4])), *no_dimensions
    )
    result_df = gold.find_rates(gold_df, "eur", "2026-06-03", day(3))
    assert collect_sorted(result_df, *gold.VALUE_COLUMNS) == [(3.0, 50.0, 2.0)]
    assert [row.date for row in gold.find_rates(gold_df).collect()] == [
        day(n) for n in (1, 2, 3, 4)
    ]


def test_summary_excludes_pairs_missing_on_latest_date(spark, no_dimensions):
    bronze_df = bronze(spark, pull(1, {"EUR": 1, "GBP": 5}), pull(2, {"EUR": 2}))
    summary_df = gold.latest_summary(bronze_df, *no_dimensions)
    assert collect_sorted(summary_df, "target_currency", *gold.VALUE_COLUMNS) == [
        ("EUR", 2.0, 100.0, 1.5)
    ]
    latest_df = gold.latest_with_age(cleaned_rates(bronze_df), day(4))
    assert collect_sorted(latest_df, "target_currency", "age_days", "stale") == [
        ("EUR", 2, False),
        ("GBP", 3, True),
    ]


@pytest.mark.parametrize("broadcast_keys", [BROADCAST_KEYS.default, 0])
@pytest.mark.parametrize("empty_day", [201, 300])
def test_summary_looks_back_across_long_gaps(
    spark, no_dimensions, configure, broadcast_keys, empty_day
):
    configure(BROADCAST_KEYS.key, broadcast_keys)
    bronze_df = bronze(
        spark, pull(1, {"EUR": 1}), pull(200, {"EUR": 2}), pull(empty_day, {})
    )
    summary_df = gold.latest_summary(bronze_df, *no_dimensions)
    assert collect_sorted(summary_df, "date", *gold.VALUE_COLUMNS) == [
        (day(200), 2.0, 100.0, 1.5)
    ]


def test_summary_is_sorted_by_target_currency(spark, awkward):
    targets = [
        row.target_currency
        for row in latest_rates_summary(spark, str(awkward)).collect()
    ]
    assert len(set(targets)) > 3 and targets == sorted(targets)


def test_each_range_lookup_is_sorted_by_date(spark, awkward):
    keys = [
        (row.lookup, row.date)
        for row in gold_range_lookup(spark, str(awkward)).collect()
    ]
    assert len(keys) > 50 and keys == sorted(keys)
