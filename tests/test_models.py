"""Test models and estimates against brute-force references, synthetic data and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from fxstrata import Dataset, RateStore
from fxstrata.models import clusters, comovement, forecast, regimes, revision_risk
from fxstrata.operators import indicators, sketches
from fxstrata.plans.publish import backtest_forecast
from fxstrata.queries import markets
from tests.builders import (
    bronze,
    day,
    minutes_after_noon,
    pull,
    make_rate_series,
    silver,
)
from tests.compare import assert_same_rows, collect_sorted, run_reference_sql


def rates_from_log_returns(log_returns, start: float = 10.0) -> list[float]:
    """Build a rate series from a starting rate and log returns."""
    return (start * np.exp(np.cumsum([0.0, *log_returns]))).tolist()


def gaussian_noise(seed: int, size: int, stddev: float = 0.005) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, stddev, size)


def reference_changes(rates: list[tuple], limit: float = 5.0) -> dict[tuple, dict]:
    """Return each pair's percentage changes by date, clipped to +/- `limit`."""
    histories = defaultdict(list)
    for date, base, target, rate in sorted(rates):
        histories[base, target].append((date, rate))
    return {
        pair: {
            date: max(
                -limit, min(limit, round((rate - prev_rate) / prev_rate * 100, 4))
            )
            for (_, prev_rate), (date, rate) in pairwise(history)
        }
        for pair, history in histories.items()
    }


@pytest.fixture(scope="module")
def awkward_rates(awkward):
    return [
        row[:4]
        for row in collect_sorted(run_reference_sql("silver_cleaned_rates", awkward))
    ]


def test_ewma_matches_recursive_formula_over_full_history(spark):
    histories = {
        "LONG": rates_from_log_returns(gaussian_noise(1, 700, 0.05)),
        "ONCE": [1.0] + [10.0] * 600,
        "TINY": [1e-200, 3e-200],
        "HUGE": [1e300 * (1 + i % 2) for i in range(130)],
        "ONE": [2.0],
    }
    expected = {}
    for target, rates in histories.items():
        ewma, variance = rates[0], None
        expected[day(1), target] = ewma, None
        for day_number, (prev_rate, rate) in enumerate(pairwise(rates), 2):
            squared_return = math.log(rate / prev_rate) ** 2
            ewma = 0.25 * rate + 0.75 * ewma
            variance = (
                squared_return
                if variance is None
                else 0.06 * squared_return + 0.94 * variance
            )
            expected[day(day_number), target] = ewma, math.sqrt(variance)
    rates = [
        row
        for target, values in histories.items()
        for row in make_rate_series(values, target=target)
    ]
    smoothed = collect_sorted(indicators.smoothed_rate_and_risk(silver(spark, rates)))
    assert len(smoothed) == len(expected)
    for date, _, target, _, *values in smoothed:
        for actual, expected_value in zip(values, expected[date, target]):
            assert actual == expected_value or math.isclose(
                actual, expected_value, rel_tol=1e-11
            )


def make_wide_base_rates(num_targets: int) -> list[tuple]:
    """Build rates for a base with many targets that share one factor and each miss one date."""
    rates = []
    for i in range(num_targets):
        log_returns = gaussian_noise(0, 24) * math.sin(i) + gaussian_noise(i + 1, 24)
        history = make_rate_series(rates_from_log_returns(log_returns), "MANY", f"T{i}")
        del history[i % len(history)]
        rates += history
    return rates


@pytest.mark.parametrize("block_targets", [1, 7, 256])
def test_correlations_are_independent_of_block_size(spark, block_targets):
    rates = make_wide_base_rates(30)
    expected = []
    for ((base, a), changes_a), ((_, b), changes_b) in combinations(
        sorted(reference_changes(rates, limit=math.inf).items()), 2
    ):
        aligned = np.array(
            [
                (changes_a[date], changes_b[date])
                for date in changes_a
                if date in changes_b
            ]
        )
        expected.append((base, a, b, len(aligned), np.corrcoef(aligned.T)[0, 1]))
    result_df = comovement.change_correlations(
        silver(spark, rates), block_targets=block_targets
    )
    assert_same_rows(result_df, expected, tolerance=1e-7)


def reference_factors(rates: list[tuple]) -> list[tuple]:
    changes_by_base = defaultdict(dict)
    for (base, target), changes in reference_changes(rates).items():
        if len(changes) >= 20 and len(set(changes.values())) > 1:
            changes_by_base[base][target] = changes
    expected = []
    for base, targets in changes_by_base.items():
        if len(targets) > 1:
            dates = set().union(*targets.values())
            covariance = np.cov(
                [[series.get(d, 0) for d in dates] for series in targets.values()]
            )
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            loadings = eigenvectors[:, -1] * np.sign(max(eigenvectors[:, -1], key=abs))
            explained_variance_ratio = eigenvalues[-1] / covariance.trace()
            expected += [
                (base, *loading, explained_variance_ratio)
                for loading in zip(targets, loadings)
            ]
    return expected


def test_common_factor_is_the_leading_eigenvector(spark, awkward_rates):
    rates = (
        awkward_rates
        + make_rate_series([3] * 30, "EUR", "FLAT")
        + make_rate_series(rates_from_log_returns(gaussian_noise(2, 30)), "ALONE")
    )
    expected = reference_factors(rates)
    assert len(expected) > 15
    assert_same_rows(
        comovement.common_factor(silver(spark, rates)), expected, tolerance=1e-7
    )


def test_common_factor_handles_base_with_too_many_targets_for_one_task(spark):
    rates = make_wide_base_rates(300) + make_rate_series(
        rates_from_log_returns(gaussian_noise(2, 24)), "ALONE"
    )
    result_df = comovement.common_factor(silver(spark, rates))
    assert_same_rows(result_df, reference_factors(rates), tolerance=1e-7)


def test_comovement_returns_no_rows_for_empty_input(spark):
    assert comovement.common_factor(silver(spark, [])).collect() == []
    assert comovement.change_correlations(silver(spark, [])).collect() == []


def reference_forecasts(rates: list[tuple], cutoff) -> list[tuple]:
    rate_by_key = {row[:3]: row[3] for row in rates}
    examples = []
    for pair, by_date in reference_changes(rates).items():
        dates = list(by_date)
        changes = list(by_date.values())
        for n in range(3, len(dates)):
            examples.append(
                (dates[n], dates[n - 1], pair, [1, *changes[n - 3 : n]], changes[n])
            )
    training = [example for example in examples if example[0] < cutoff]
    design_matrix = np.array([example[3] for example in training]).reshape(-1, 4)
    weights = np.linalg.lstsq(design_matrix, [example[4] for example in training])[0]
    return [
        (
            date,
            *pair,
            rate_by_key[date, *pair],
            prev_rate,
            prev_rate * (1 + float(weights @ features) / 100),
        )
        for date, prev_date, pair, features, _ in examples
        for prev_rate in [rate_by_key[prev_date, *pair]]
        if date >= cutoff
    ]


def test_forecast_matches_least_squares_fit(spark, awkward_rates):
    cutoff = markets.FORECAST_CUTOFF
    predictions_df = forecast.backtest(silver(spark, awkward_rates), cutoff)
    assert_same_rows(predictions_df, reference_forecasts(awkward_rates, cutoff))


@pytest.mark.parametrize("cutoff", [day(1), day(12)])
def test_forecast_uses_minimum_norm_solution_when_underdetermined(spark, cutoff):
    rates = make_rate_series(
        [2**i for i in range(11)] + rates_from_log_returns(gaussian_noise(3, 8), 1024)
    )
    predictions_df = forecast.backtest(silver(spark, rates), cutoff)
    assert_same_rows(predictions_df, reference_forecasts(rates, cutoff))


def test_forecast_beats_naive_baseline_on_held_out_autocorrelated_returns(spark):
    log_returns = gaussian_noise(4, 400)
    for i in range(1, len(log_returns)):
        log_returns[i] += 0.8 * log_returns[i - 1]
    rates = rates_from_log_returns(log_returns)
    predictions_df = forecast.backtest(silver(spark, make_rate_series(rates)), day(302))
    model_metrics, naive_metrics = collect_sorted(
        forecast.backtest_errors(predictions_df)
    )
    errors = np.array(
        [
            abs(prev_rate - rate) / rate * 100
            for prev_rate, rate in pairwise(rates[300:])
        ]
    )
    assert naive_metrics == pytest.approx(
        ("no_change", 100, errors.mean(), np.sqrt((errors**2).mean()))
    )
    assert model_metrics[3] < 0.8 * naive_metrics[3]


def test_backtest_writes_error_report(spark, awkward, tmp_path):
    store = RateStore.adopt(Dataset(spark, str(awkward)), str(tmp_path / "store"))
    num_examples = backtest_forecast(store, markets.FORECAST_CUTOFF).count()
    report_df = spark.read.parquet(f"{store.root}/forecast_errors/*")
    assert collect_sorted(report_df, "forecast", "examples") == [
        ("autoregression", num_examples),
        ("no_change", num_examples),
    ]


def test_revision_risk_meets_auc_and_calibration_thresholds_on_held_out_dates(
    spark, data_root
):
    scored = markets.revision_risk_model(spark, str(data_root / "sf0.01")).toPandas()
    num_pos = scored.revised.sum()
    num_neg = (~scored.revised).sum()
    auc = (
        (scored.risk.rank()[scored.revised].sum() - num_pos * (num_pos + 1) / 2)
        / num_pos
        / num_neg
    )
    assert min(num_pos, num_neg) >= 100 and auc >= 0.7
    assert abs(scored.risk.mean() - scored.revised.mean()) <= 0.05
    assert scored.risk.between(0, 1).all()


def test_revision_risk_uses_first_pull_features_without_leakage(spark):
    valid = {"EUR": 1.5, "GBP": 2}
    invalid = {"EUR": 1.5, "GBP": None}
    training = [pull(n, invalid if n % 2 else valid) for n in range(-60, 0)]
    training += [pull(n, valid, at=minutes_after_noon(5)) for n in range(-60, 0)]
    held_out = [pull(1, invalid), pull(2, valid), pull(3, valid), pull(4, "{", "NEW")]
    repulls = [
        pull(2, invalid),
        pull(3, {"GBP": "2.0", "EUR": 1.50, "RUB": 0}),
        pull(4, {}, "NEW"),
    ]
    before = collect_sorted(
        revision_risk.backtest(bronze(spark, *training, *held_out), day(1))
    )
    after = collect_sorted(
        revision_risk.backtest(bronze(spark, *training, *held_out, *repulls), day(1))
    )
    assert [row[2] for row in before] == [False] * 4
    assert [row[2] for row in after] == [False, True, False, False]
    assert [row[3] for row in before] == [row[3] for row in after]
    assert before[0][3] > 0.8 > before[3][3] > 0.2 > before[1][3]


def test_clustering_recovers_synthetic_groups(spark):
    generators = {
        "pegged": lambda seed: np.zeros(120),
        "calm": lambda seed: gaussian_noise(seed, 120, 0.002),
        "sliding": lambda seed: gaussian_noise(seed, 120, 0.004) + 0.02,
        "volatile": lambda seed: gaussian_noise(seed, 120, 0.02),
    }
    rates = make_rate_series(rates_from_log_returns(gaussian_noise(0, 19)), "short")
    for label, make_returns in generators.items():
        rates += [
            row
            for seed in range(8)
            for row in make_rate_series(
                rates_from_log_returns(make_returns(seed)), label, f"T{seed}"
            )
        ]
    clusters_df = clusters.cluster_pairs(silver(spark, rates))
    assert set(collect_sorted(clusters_df, "cluster_id", "base_currency")) == set(
        enumerate(generators)
    )
    expected_features = [
        (*pair, np.mean(values), np.std(values, ddof=1), np.mean(np.equal(values, 0)))
        for pair, by_date in reference_changes(rates).items()
        if len(values := list(by_date.values())) >= 20
    ]
    assert_same_rows(clusters_df.drop("cluster_id"), expected_features)


@pytest.mark.parametrize("shapes", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, shapes):
    rates = [
        row
        for n in range(6)
        for row in make_rate_series(
            rates_from_log_returns(gaussian_noise(n % shapes, 25)), target=f"T{n}"
        )
    ]
    clusters_df = clusters.cluster_pairs(silver(spark, rates))
    assert set(collect_sorted(clusters_df, "cluster_id")) == {
        (i,) for i in range(shapes)
    }


def test_clustering_converges_with_low_inertia_on_sample_dataset(spark, data_root):
    clustered = markets.pair_behaviour_clusters(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    features = clustered[clusters.FEATURE_COLUMNS]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(clustered.cluster_id).mean().to_numpy()
    distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clustered)), clustered.cluster_id]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.65 * (standardized.to_numpy() ** 2).sum()


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    rates = [
        row
        for n in range(30)
        for row in make_rate_series(
            rates_from_log_returns(gaussian_noise(n, 999, 0.1)), f"B{n}"
        )
    ]
    rates += (
        make_rate_series([1, 2], target="ONE")
        + make_rate_series([1], target="NONE")
        + make_rate_series([3] * 9, target="")
    )
    changes_by_target = defaultdict(list)
    for (_, target), by_date in reference_changes(rates, limit=math.inf).items():
        changes_by_target[target] += by_date.values()
    estimates = collect_sorted(sketches.change_quantiles(silver(spark, rates)))
    assert [row[0] for row in estimates] == ["", "EUR", "ONE"]
    for target, observations, *values in estimates:
        changes = sorted(changes_by_target[target])
        assert observations == len(changes)
        for quantile, value in zip((0.01, 0.5, 0.99), values):
            ranks = range(
                bisect_left(changes, value) + 1, bisect_right(changes, value) + 1
            )
            assert (
                min(abs(rank - quantile * observations) for rank in ranks)
                <= 0.002 * observations + 1
            )


def test_approximate_distinct_counts_are_within_tolerance(spark):
    rng = random.Random(2)
    codes = ["", *(f"C{i}" for i in range(400))]
    keys = {
        (day(rng.randint(180, 250)), *rng.choices(codes, k=2)) for _ in range(60_000)
    }
    pairs_by_period = defaultdict(list)
    for date, *pair in keys:
        for period in (f"{date:%Y-%m}", f"{date:%Y}", "all"):
            pairs_by_period[period].append(tuple(pair))
    estimates = collect_sorted(
        sketches.active_pairs(silver(spark, [(*key, 1.0) for key in keys]))
    )
    assert [row[0] for row in estimates] == sorted(pairs_by_period)
    for period, num_rows, num_pairs, num_bases in estimates:
        assert num_rows == len(pairs_by_period[period])
        assert num_pairs == pytest.approx(len(set(pairs_by_period[period])), rel=0.05)
        assert num_bases == pytest.approx(
            len({base for base, _ in pairs_by_period[period]}), rel=0.05
        )


@pytest.fixture(scope="module")
def spells(spark):
    volatile_returns = gaussian_noise(1, 200)
    shock_returns = gaussian_noise(2, 200)
    outlier_rates = rates_from_log_returns(gaussian_noise(3, 200))
    volatile_returns[80:120] *= 5
    shock_returns[99] = math.log(1.3)
    outlier_rates[50] *= 10
    histories = {
        "STORM": rates_from_log_returns(volatile_returns),
        "SHOCK": rates_from_log_returns(shock_returns),
        "SURGE": rates_from_log_returns(-shock_returns),
        "SLIP": outlier_rates,
        "PEG": [2.0] * 90 + [2.01] + [2.0] * 110,
        "UNPEGGED": [2.0] * 100 + rates_from_log_returns(gaussian_noise(4, 100), 2.1),
        "ONE": [1.0],
    }
    rates = [
        row
        for target, values in histories.items()
        for row in make_rate_series(values, target=target)
    ]
    periods_by_target = defaultdict(list)
    for period in (
        regimes.volatility_regimes(silver(spark, rates)).orderBy("start_date").collect()
    ):
        periods_by_target[period.target_currency].append(period)
    return periods_by_target


def test_regime_periods_alternate_and_cover_every_row_once(spells):
    assert len(spells) == 7
    for target, periods in spells.items():
        assert sum(period.observations for period in periods) == (
            1 if target == "ONE" else 201
        )
        for previous, current in pairwise(periods):
            assert previous.regime != current.regime
            assert (current.start_date - previous.end_date).days == 1


def test_volatility_burst_is_a_single_turbulent_period(spells):
    calm, turbulent, _ = spells["STORM"]
    assert (
        turbulent.regime == "turbulent" and turbulent.volatility > 3 * calm.volatility
    )


def test_detects_boundaries_of_injected_turbulent_periods(spark):
    scale = np.repeat([1, 5, 1], [80, 40, 80])
    rates = [
        row
        for n in range(50)
        for row in make_rate_series(
            rates_from_log_returns(gaussian_noise(n, 200) * scale), target=f"T{n}"
        )
    ]
    regimes_df = regimes.volatility_regimes(silver(spark, rates))
    turbulent_periods = regimes_df.where("regime = 'turbulent'").collect()
    assert sorted(period.target_currency for period in turbulent_periods) == sorted(
        f"T{n}" for n in range(50)
    )
    # A large calm return next to a turbulent period looks like part of it, so allow boundary errors.
    boundary_errors = [
        (period.start_date - day(82), period.end_date - day(121))
        for period in turbulent_periods
    ]
    assert (
        np.mean(
            [abs(error.days) <= 3 for errors in boundary_errors for error in errors]
        )
        >= 0.9
    )


def test_change_points_match_optimal_segmentation(spark):
    def compute_penalized_score(
        states: tuple[int, ...], evidence: list[float]
    ) -> float:
        switches = sum(
            previous != current for previous, current in pairwise((0, *states))
        )
        return np.dot(states, evidence) - regimes.SWITCH_PENALTY * switches

    histories = [
        list(zip(map(day, range(10)), gaussian_noise(n, 10, 7).tolist()))
        for n in range(60)
    ]
    df = spark.createDataFrame(
        [(history,) for history in histories],
        "rows array<struct<date: date, evidence: double>>",
    )
    for history, change_points in df.select(
        "rows", regimes.change_point_dates(df.rows)
    ).collect():
        evidence = [row.evidence for row in history]
        best_states = max(
            product((0, 1), repeat=10),
            key=lambda states: compute_penalized_score(states, evidence),
        )
        assert change_points == [
            day(n) for n, (a, b) in enumerate(pairwise((0, *best_states))) if a != b
        ]


@pytest.mark.parametrize("target, loser", [("SHOCK", "SHOCK"), ("SURGE", "USD")])
def test_persistent_jump_flags_weakened_currency_as_devalued(spells, target, loser):
    (period,) = (period for period in spells[target] if period.devaluation)
    assert period.start_date <= day(101) <= period.end_date
    assert (period.regime, period.devalued_currency) == ("turbulent", loser)


def test_step_change_in_fixed_rate_is_a_devaluation(spark):
    rates = make_rate_series([1] * 40 + [1.3] * 40, target="LONG")
    rates += make_rate_series([1] * 15 + [1.5] * 40, target="SHORT")
    devaluations_df = regimes.volatility_regimes(silver(spark, rates)).where(
        "devaluation"
    )
    assert collect_sorted(
        devaluations_df, "devalued_currency", "regime", "start_date", "broken_peg"
    ) == [
        ("LONG", "turbulent", day(41), True),
        ("SHORT", "turbulent", day(16), False),
    ]


def test_broken_peg_requires_sustained_deviation(spells):
    (period,) = (period for period in spells["UNPEGGED"] if period.broken_peg)
    assert (period.regime, period.start_date) == ("turbulent", day(101))


@pytest.mark.parametrize("target", ["SLIP", "PEG", "ONE"])
def test_single_outlier_does_not_trigger_regime_change(spells, target):
    (period,) = spells[target]
    assert (period.regime, period.devaluation, period.broken_peg) == (
        "calm",
        False,
        False,
    )
