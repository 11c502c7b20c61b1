"""Detect arbitrage cycles: same-date conversion cycles whose rates multiply to more than 1.

The search runs Bellman-Ford on log rates, with one join per hop, across all dates at once.
Each currency keeps the highest-gain simple path (no repeated currency) that reaches it, until no
path can be improved. Any edge that would still improve its target must then point back into its
own path, closing a profitable cycle. A currency with no incoming edges can only start a path, so
its outgoing edges are used in the first hop only.

A single bad quote can lie on exponentially many cycles, so they cannot all be enumerated. Instead,
every profitable cycle, of any length, is guaranteed to share a quote with a reported cycle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.operators.graphs import build_bidirectional_edges
from fxstrata.operators.joins import lookup
from fxstrata.operators.ordering import latest_rows
from fxstrata.schemas import RATE_KEY
from fxstrata.sources.scratch import ScratchTable, run_with_scratch_cleanup, materialize

# Log gains per conversion below this threshold are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12

_CHECKPOINT_INTERVAL = 4
_MAX_SLICE_LENGTH = 2**30
_LEGS_SCHEMA = "array<struct<source: string, rate: double, inverted: boolean>>"


def find_arbitrage_cycles(
    silver_df: DataFrame, min_gain: float = 0.0, invert: bool = False
) -> DataFrame:
    """Return one row per detected arbitrage cycle, identified by the quote of its last conversion.

    `currencies` starts and ends with the same currency, and `gain_factor` is the product of `rates`.
    With `invert`, quotes also apply in reverse at the inverse rate, and `inverted` flags those legs.
    `min_gain` filters the results by total cycle gain; it does not affect the search.
    """

    def run_search() -> DataFrame:
        edges = materialize(_build_edges(silver_df, invert))
        reachable_nodes = materialize(
            edges.select("date", F.col("target").alias("source")).distinct()
        )
        reachable_edges = materialize(
            lookup(edges, reachable_nodes, ["date", "source"], "left_semi")
        )
        paths = _find_best_paths(edges, reachable_edges, reachable_nodes)
        return _extract_cycles(reachable_edges, paths).filter(
            F.col("gain_factor") > 1 + min_gain
        )

    return run_with_scratch_cleanup(silver_df.sparkSession, run_search)


def _build_edges(silver_df: DataFrame, invert: bool) -> DataFrame:
    """Build the conversion edges, excluding self-loops and edges into sink nodes."""
    quotes = silver_df.filter("base_currency != target_currency")
    edges = build_bidirectional_edges(
        quotes.select(*RATE_KEY, F.col("exchange_rate").alias("rate"))
    )
    edges = edges.withColumn("rate", F.expr("if(inverted, 1 / rate, rate)"))
    edges = materialize(edges if invert else edges.filter("NOT inverted"))
    non_sink_nodes = edges.select("date", F.col("source").alias("target")).distinct()
    return lookup(edges, non_sink_nodes, ["date", "target"], "left_semi")


def _find_best_paths(
    links: DataFrame, reachable_edges: DataFrame, reachable_nodes: DataFrame
) -> DataFrame:
    """Return the `legs` and log `gain` of the best path ending at each `source`, per date.

    Paths start with any edge in `links` and continue along `reachable_edges`, the edges out of
    `reachable_nodes` (currencies with an incoming edge). Currencies that no path reaches with a
    gain are omitted.
    """
    initial_state = {
        "gain": F.lit(0.0),
        "legs": F.array().cast(_LEGS_SCHEMA),
        "new": F.lit(True),
    }
    paths_table = ScratchTable(_extend_paths(links.withColumns(initial_state)))
    # A self-loop with a null rate carries each path forward until a better one replaces it.
    self_loops = reachable_nodes.withColumn("target", F.col("source"))
    candidate_edges = materialize(
        reachable_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    while not paths_table.rows.filter("new").isEmpty():
        paths = paths_table.rows
        for _ in range(_CHECKPOINT_INTERVAL):
            paths = _extend_paths(
                candidate_edges.join(paths.hint("shuffle_hash"), ["date", "source"])
            )
        previous_table = paths_table
        paths_table = ScratchTable(paths)
        previous_table.discard()
    return paths_table.rows


def _extend_paths(candidates: DataFrame) -> DataFrame:
    """Select the best path to each target from rows that pair a path with an outgoing edge."""
    is_extension = F.isnotnull("rate")
    gain = F.col("gain") + F.zeroifnull(F.log("rate"))
    score = gain - F.when(is_extension, ROUNDING_TOLERANCE).otherwise(0.0)
    candidate_path = F.struct(
        score.alias("merit"),
        gain.alias("gain"),
        F.when(is_extension, _append_leg()).otherwise(F.col("legs")).alias("legs"),
        is_extension.alias("new"),
    )
    is_allowed = ~is_extension | (
        F.col("new") & ~F.array_contains("legs.source", F.col("target"))
    )
    # Prune paths with a loss, since starting a new path at the target is always better.
    return (
        candidates.filter(is_allowed & (score >= 0))
        .groupBy("date", F.col("target").alias("source"))
        .agg(F.max(candidate_path).alias("best"))
        .select("date", "source", "best.gain", "best.legs", "best.new")
    )


def _append_leg() -> Column:
    return F.array_append("legs", F.struct("source", "rate", "inverted"))


def _extract_cycles(links: DataFrame, paths: DataFrame) -> DataFrame:
    cycle_start = F.array_position("legs.source", F.col("target"))
    cycle = F.col("cycle")
    log_gain = F.aggregate(
        cycle["rate"], F.lit(0.0), lambda total, rate: total + F.log(rate)
    )
    cycle_legs = F.slice(_append_leg(), cycle_start, _MAX_SLICE_LENGTH)
    currencies = F.array_append(cycle["source"], F.col("target"))
    profitable_cycles = (
        links.join(paths, ["date", "source"])
        .withColumn("cycle", F.when(cycle_start > 0, cycle_legs))
        .withColumn("gain", log_gain)
        .filter(F.col("gain") > ROUNDING_TOLERANCE)
        .withColumn(
            "leg_set",
            F.sort_array(
                F.arrays_zip(cycle, F.slice(currencies, 2, _MAX_SLICE_LENGTH))
            ),
        )
    )
    # Deduplicate rotations: the same cycle may be found from several starting currencies.
    return latest_rows(profitable_cycles, ["date", "leg_set"], ["source"]).select(
        "date",
        F.expr("if(inverted, target, source)").alias("base_currency"),
        F.expr("if(inverted, source, target)").alias("target_currency"),
        F.size(cycle).alias("conversions"),
        currencies.alias("currencies"),
        cycle["rate"].alias("rates"),
        cycle["inverted"].alias("inverted"),
        F.exp("gain").alias("gain_factor"),
        (F.expm1("gain") * 100).alias("gain_pct"),
    )
