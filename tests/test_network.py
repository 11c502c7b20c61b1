"""Test the graph jobs against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest

from fxstrata.models import arbitrage, consistency
from fxstrata.models.arbitrage import find_arbitrage_cycles
from fxstrata.models.consistency import consistent_usd_values
from fxstrata.operators.network import conversion_routes, pegged_blocs
from fxstrata.session import SOLVER_BLOCK_CODES
from tests.builders import day, make_rate_series, silver
from tests.compare import assert_same_rows, collect_sorted


def random_quotes(
    seed: int, codes: list[str], count: int, noise: float, dates=(1,)
) -> list[tuple]:
    """Generate quotes for random pairs, including self-quotes, that are consistent up to `noise`."""
    rng = random.Random(seed)
    true_values = {code: math.exp(rng.uniform(-3, 3)) for code in codes}
    keys = {(day(n), *rng.choices(codes, k=2)) for n in dates for _ in range(count)}
    return [
        (
            date,
            base,
            target,
            true_values[target] / true_values[base] * math.exp(rng.gauss(0, noise)),
        )
        for date, base, target in sorted(keys)
    ]


def reference_routes(quotes: list[tuple]) -> list[tuple]:
    codes = {code for quote in quotes for code in quote[1:3]}
    routes = {"USD": (0, None, 1.0)} if "USD" in codes else {}
    for hops in range(len(codes)):
        for via in sorted(code for code, route in routes.items() if route[0] == hops):
            for code in codes - routes.keys():
                pair_quotes = [
                    quote for quote in quotes if {*quote[1:3]} == {via, code}
                ]
                if pair_quotes:
                    _, base, _, rate = max(
                        pair_quotes, key=lambda quote: (quote[0], quote[1] == via)
                    )
                    routes[code] = (
                        hops + 1,
                        via,
                        routes[via][2] * (rate if base == via else 1 / rate),
                    )
    return [(code, *routes.get(code, (None,) * 3)) for code in codes]


def reference_usd_values(quotes: list[tuple]) -> list[tuple]:
    values = []
    for date in {quote[0] for quote in quotes}:
        daily_quotes = [
            quote for quote in quotes if quote[0] == date and quote[1] != quote[2]
        ]
        unknowns = [code for code, hops, *_ in reference_routes(daily_quotes) if hops]
        if unknowns:
            design_matrix = [
                [(c == target) - (c == base) for c in unknowns]
                for _, base, target, _ in daily_quotes
            ]
            log_values = np.linalg.lstsq(
                design_matrix, [math.log(quote[3]) for quote in daily_quotes]
            )[0]
            values += [
                (date, "USD", 1.0),
                *((date, c, math.exp(x)) for c, x in zip(unknowns, log_values)),
            ]
    return values


def find_profitable_cycles(quotes: list[tuple], invert: bool) -> dict[frozenset, float]:
    """Map each profitable simple cycle's (date, base, target, inverted) legs to its gain factor."""
    adjacency = defaultdict(list)
    for date, base, target, rate in quotes:
        if base != target:
            adjacency[date, base].append(
                ((date, target), (date, base, target, False), rate)
            )
            adjacency[date, target] += [
                ((date, base), (date, base, target, True), 1 / rate)
            ] * invert

    def search_cycles(path: list[tuple], legs: frozenset, gain: float):
        for node, leg, rate in adjacency[path[-1]]:
            if node == path[0] and gain * rate > 1 + 1e-11:
                yield legs | {leg}, gain * rate
            elif node not in path:
                yield from search_cycles([*path, node], legs | {leg}, gain * rate)

    return dict(
        cycle for node in adjacency for cycle in search_cycles([node], frozenset(), 1.0)
    )


def test_routes_match_brute_force(spark):
    codes = ["USD", "usd", "", "É", *(f"C{n}" for n in range(26))]
    quotes = random_quotes(3, codes, 14, 0.2, dates=(1, 2, 3))
    quotes += [
        (date, target, base, 3.0)
        for date, base, target, _ in quotes[::3]
        if base != target
    ]
    quotes += [(day(1), "ISLE", "REEF", 2.0), (day(1), "LONE", "LONE", 1.0)]
    expected = reference_routes(quotes)
    assert max(hops or 0 for _, hops, *_ in expected) >= 4
    assert_same_rows(conversion_routes(silver(spark, quotes)), expected)


def test_nothing_is_reachable_without_usd(spark):
    routes_df = conversion_routes(silver(spark, [(day(1), "EUR", "GBP", 0.8)]))
    assert collect_sorted(routes_df) == [
        ("EUR", None, None, None),
        ("GBP", None, None, None),
    ]


def test_long_chain_of_pegs_forms_one_bloc(spark):
    chain = [f"C{i:02d}" for i in range(40)]
    rates = [
        rate
        for pair in pairwise(chain)
        for rate in make_rate_series([2] * 18 + [3, 4], *pair)
    ]
    rates += make_rate_series([2] * 17 + [3, 4, 5], "C00", "LOOSE") + make_rate_series(
        [2] * 19, "C00", "YOUNG"
    )
    rates += make_rate_series([1] * 20, "SELF", "SELF") + make_rate_series(
        [1] * 20, "Y", "X"
    )
    expected = [(code, "C00", 40) for code in chain] + [("X", "X", 2), ("Y", "X", 2)]
    assert_same_rows(pegged_blocs(silver(spark, rates)), expected)


@pytest.mark.parametrize("block_codes", [SOLVER_BLOCK_CODES.default, 2])
def test_consistent_values_match_least_squares_solution(spark, configure, block_codes):
    configure(SOLVER_BLOCK_CODES.key, block_codes)
    quotes = random_quotes(5, ["USD", "", "É", "usd", "A", "B"], 12, 0.3, dates=(1, 2))
    quotes += random_quotes(6, list("ABCD"), 9, 0.3, dates=(3,))
    quotes += [(day(1), "ISLE", "REEF", 2.0), (day(4), "EUR", "USD", 4.0)]
    quotes += [
        (day(5), "USD", "USD", 2.0),
        *((day(6), "USD", code, 1.0) for code in "ABCDE"),
    ]
    assert_same_rows(
        consistent_usd_values(silver(spark, quotes)), reference_usd_values(quotes)
    )


def test_consistent_values_stay_exact_along_a_long_chain(spark):
    chain = ["USD", *(f"C{i}" for i in range(400))]
    quotes = [(day(1), *pair, 1.01) for pair in pairwise(chain)]
    expected = [(day(1), code, 1.01**hops) for hops, code in enumerate(chain)]
    assert_same_rows(consistent_usd_values(silver(spark, quotes)), expected)


def test_date_with_thousands_of_currencies_needs_no_cross_block_iterations(spark):
    cycle_codes = ["USD", *(f"C{i}" for i in range(2999))]
    log_rates = np.random.default_rng(7).normal(0, 0.1, len(cycle_codes))
    edges = pairwise([*cycle_codes, "USD"])
    quotes = [
        (day(1), *pair, math.exp(log_rate)) for pair, log_rate in zip(edges, log_rates)
    ]
    quotes += [(day(1), f"ISLE{i}", f"ISLE{i + 1}", 2.0) for i in range(500)]
    random.Random(7).shuffle(quotes)
    # Least squares distributes a cycle's residual equally across its quotes.
    log_values = [0.0, *np.cumsum(log_rates - log_rates.mean())]
    with mock.patch.object(
        consistency, "_solve", side_effect=AssertionError("several blocks")
    ):
        values_df = consistent_usd_values(silver(spark, quotes))
    assert_same_rows(
        values_df,
        [(day(1), code, math.exp(x)) for code, x in zip(cycle_codes, log_values)],
    )


def test_solver_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(consistency, "STEPS_PER_UNKNOWN", 0)
    with pytest.raises(ArithmeticError, match="converge"):
        consistent_usd_values(silver(spark, [(day(1), "USD", "EUR", 2.0)]))


@pytest.mark.parametrize("invert", [False, True])
def test_cycles_match_brute_force(spark, invert):
    codes = ["USD", "", "É", "A", "B", "C"]
    quotes = random_quotes(1, codes, 14, 0.0, dates=range(1, 4))
    quotes += random_quotes(2, codes, 14, 0.0005, dates=range(4, 24))
    quotes += random_quotes(3, codes[1:], 9, 0.05, dates=range(24, 44))
    expected = find_profitable_cycles(quotes, invert)
    reported = set()

    for cycle in find_arbitrage_cycles(silver(spark, quotes), invert=invert).collect():
        legs = [
            (cycle.date, *(pair[::-1] if inverted else pair), inverted)
            for pair, inverted in zip(
                pairwise(cycle.currencies), cycle.inverted, strict=True
            )
        ]
        assert cycle.gain_factor == pytest.approx(expected[frozenset(legs)])
        assert cycle.gain_factor == pytest.approx(math.prod(cycle.rates))
        assert (len(legs), legs[-1][:3]) == (cycle.conversions, cycle[:3])
        assert frozenset(legs) not in reported
        reported.add(frozenset(legs))
    assert len(expected) > 40 and all(
        legs & frozenset().union(*reported) for legs in expected
    )


def test_min_gain_applies_to_the_whole_cycle(spark):
    quotes = [(day(1), "USD", code, 1.0) for code in "ABCD"]
    quotes += [(day(1), *pair, 1.0009) for pair in pairwise("ABCDA")]
    quotes += [(day(2), *pair, 1.0004) for pair in pairwise("ABA")]
    (cycle,) = find_arbitrage_cycles(silver(spark, quotes), min_gain=0.001).collect()
    assert set(cycle.currencies) == set("ABCD") and cycle.gain_factor == pytest.approx(
        1.0009**4
    )


def test_finds_long_cycle_disconnected_from_usd(spark):
    cycle_codes = [f"R{i}" for i in range(11)]
    quotes = [
        (day(1), *pair, 1.01) for pair in pairwise([*cycle_codes, cycle_codes[0]])
    ]
    quotes += [(day(1), "USD", "EUR", 0.9), (day(1), "A", "R4", 7.0)]
    (cycle,) = find_arbitrage_cycles(silver(spark, quotes)).collect()
    assert set(cycle.currencies) == set(cycle_codes) and not any(cycle.inverted)
    assert cycle.gain_factor == pytest.approx(1.01**11)


def test_cycle_search_prunes_currencies_without_incoming_edges(spark, monkeypatch):
    quotes = [(day(1), *pair, 1.01) for pair in pairwise("ABCA")]
    quotes += [(day(1), f"SPOKE{i}", "A", 2.0 + i) for i in range(200)]
    row_counts = []

    class RowCountingTable(arbitrage.ScratchTable):
        def __init__(self, df):
            super().__init__(df)
            row_counts.append(self.rows.count())

    monkeypatch.setattr(arbitrage, "ScratchTable", RowCountingTable)
    (cycle,) = find_arbitrage_cycles(silver(spark, quotes)).collect()
    assert cycle.currencies == list("ABCA") and max(row_counts) == 3
