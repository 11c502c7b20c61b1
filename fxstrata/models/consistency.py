"""Estimate one consistent USD value per currency and date from slightly conflicting quotes.

In log space, each quote gives the equation value(target) - value(base) = rate. With USD fixed at
zero, the least-squares values solve a linear system in the Laplacian of the date's quote graph.

Each date's currency codes are hash-partitioned into blocks with a bounded number of quotes, and a
task solves each block by sparse conjugate gradients. Single-block dates need only one shuffle. For
larger dates, the block solver preconditions a distributed conjugate gradient solve, with one join
and one table write per iteration. Fewer cross-block quotes mean fewer iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BASE
from fxstrata.models import kernels
from fxstrata.operators.graphs import connected_components, build_bidirectional_edges
from fxstrata.operators.joins import lookup
from fxstrata.schemas import DOUBLE, RATE_KEY, schema
from fxstrata.session import SOLVER_BLOCK_CODES
from fxstrata.sources.scratch import ScratchTable, run_with_scratch_cleanup, materialize

# A date has converged when its squared residual falls to this fraction of its initial value.
RESIDUAL_TOLERANCE = 1e-26

# In exact arithmetic, n unknowns need at most n iterations. The solver is considered stalled
# after this multiple of n.
STEPS_PER_UNKNOWN = 10

_NOT_CONVERGED_MESSAGE = "the values of some date did not converge"
_NODE_KEY = ["date", "code"]
_STATE_COLUMNS = "block log_value residual direction response initial_size last_size last_step".split()


def consistent_usd_values(silver: DataFrame) -> DataFrame:
    """Compute `units_per_usd` for every currency connected to USD in each date's quote graph.

    Raises ArithmeticError if the solver does not converge.
    """
    block_size = SOLVER_BLOCK_CODES.get(silver.sparkSession)

    def compute_values() -> DataFrame:
        quotes = silver.filter("base_currency != target_currency").select(
            *RATE_KEY, "exchange_rate"
        )
        quotes = materialize(quotes)
        block_counts = quotes.groupBy("date").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        multi_block_dates = materialize(block_counts.filter("blocks > 1"))
        solved = _solve_single_block_dates(
            quotes.join(_broadcast_per_date(multi_block_dates), "date", "left_anti")
        )
        if not multi_block_dates.isEmpty():
            multi_block_quotes = quotes.join(
                _broadcast_per_date(multi_block_dates), "date", "left_semi"
            )
            solved = solved.union(
                _solve_multi_block_dates(multi_block_quotes, multi_block_dates)
            )
        values = solved.select(
            "date",
            F.col("code").alias("currency_code"),
            F.exp("log_value").alias("units_per_usd"),
        )
        return values.union(
            solved.select("date", F.lit(DEFAULT_BASE), F.lit(1.0)).distinct()
        )

    return run_with_scratch_cleanup(silver.sparkSession, compute_values)


def _solve_single_block_dates(quotes: DataFrame) -> DataFrame:
    """Solve for the `log_value` of USD-connected currencies on dates that fit in one block."""
    steps_per_unknown = STEPS_PER_UNKNOWN
    solved = materialize(
        quotes.groupBy("date").applyInArrow(
            lambda block: kernels.solve_date(block, DEFAULT_BASE, steps_per_unknown),
            "date date, code string, log_value double",
        )
    )
    if solved.filter(F.isnan("log_value")).count():
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
    return solved


def _solve_multi_block_dates(quotes: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Solve for the `log_value` of USD-connected currencies on dates that span several blocks."""
    links = materialize(build_bidirectional_edges(quotes))
    unknowns = materialize(_find_usd_connected_nodes(links))
    max_unknowns = unknowns.groupBy("date").count().agg(F.max("count")).first()[0] or 0
    system = materialize(_system(links, unknowns, block_counts))
    return _solve(system, max_unknowns * STEPS_PER_UNKNOWN).select(
        *_NODE_KEY, "log_value"
    )


def _broadcast_per_date(df: DataFrame) -> DataFrame:
    """Broadcast a table with one narrow row per date, whose size is bounded by the calendar."""
    return F.broadcast(df)


def _find_usd_connected_nodes(links: DataFrame) -> DataFrame:
    components = connected_components(links, ["date"])
    is_usd = F.col("code") == DEFAULT_BASE
    usd_nodes = _broadcast_per_date(components.filter(is_usd))
    return (
        components.filter(~is_usd)
        .join(usd_nodes, ["date", "component"], "left_semi")
        .select(_NODE_KEY)
    )


def _system(
    links: DataFrame, unknowns: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Build the sparse Laplacian as (`code`, `other`, `weight`) entries.

    Diagonal entries also carry the right-hand side of the system as `inflow`.
    """

    def block_id(code_col: str) -> Column:
        return F.pmod(F.xxhash64(code_col), F.col("blocks"))

    log_rate = F.when(F.col("inverted"), -F.log("exchange_rate")).otherwise(
        F.log("exchange_rate")
    )
    in_edges = links.withColumnsRenamed({"target": "code", "source": "other"})
    in_edges = lookup(in_edges, unknowns, _NODE_KEY, "left_semi")
    diagonal = in_edges.groupBy(_NODE_KEY).agg(
        F.col("code").alias("other"),
        F.count("*").alias("weight"),
        F.sum(log_rate).alias("inflow"),
    )
    off_diagonal = in_edges.filter(F.col("other") != DEFAULT_BASE).select(
        *_NODE_KEY, "other", F.lit(-1.0).alias("weight")
    )
    return (
        diagonal.unionByName(off_diagonal, allowMissingColumns=True)
        .join(_broadcast_per_date(block_counts), "date")
        .withColumns(
            {
                "block": block_id("code"),
                "within_block": block_id("code") == block_id("other"),
            }
        )
        .drop("blocks")
    )


def _solve(system: DataFrame, max_iterations: int) -> DataFrame:
    """Run conjugate gradients on all dates at once, with per-date step sizes, until all converge."""
    initial_state = system.filter("code = other").withColumns(
        {"residual": F.col("inflow")}
        | dict.fromkeys(["log_value", "direction", "response"], F.lit(0.0))
        | dict.fromkeys(
            ["initial_size", "last_size", "last_step"], F.lit(None).cast("double")
        )
    )
    state = ScratchTable(_apply_preconditioner(initial_state, system))
    is_active = F.isnotnull("probe")
    for _ in range(max_iterations + 1):
        stats = _compute_convergence_stats(state.rows.filter(is_active))
        current = state.rows.drop("initial_size").join(
            _broadcast_per_date(stats), "date", "left"
        )
        needs_iteration = F.coalesce("going", F.lit(False))
        active_system = system.join(
            _broadcast_per_date(stats.filter("going")), "date", "left_semi"
        )
        updated = _apply_preconditioner(
            _conjugate_gradient_step(current.filter(needs_iteration)), active_system
        )
        converged = current.filter(~needs_iteration).select(*_NODE_KEY, "log_value")
        next_state = ScratchTable(
            updated.unionByName(converged, allowMissingColumns=True)
        )
        state.discard()
        state = next_state

        active_count, nan_count = state.rows.agg(
            F.count("probe"), F.count_if(F.isnan("probe"))
        ).first()
        if nan_count:
            break
        if not active_count:
            return state.rows
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)


def _apply_preconditioner(state: DataFrame, system: DataFrame) -> DataFrame:
    """Add the preconditioned residual as `probe` and its product with the Laplacian as `echo`."""
    state = state.select(*_NODE_KEY, *_STATE_COLUMNS)
    steps_per_unknown = STEPS_PER_UNKNOWN
    block_entries = system.filter("within_block").select(
        *(
            F.col(name).alias(name)
            for name in ("date", "block", "code", "other", "weight")
        )
    )
    preconditioned = (
        state.groupBy("date", "block")
        .cogroup(block_entries.groupBy("date", "block"))
        .applyInArrow(
            lambda unknowns, entries: kernels.solve_block(
                unknowns, entries, steps_per_unknown
            ),
            schema(state.schema, probe=DOUBLE),
        )
    )
    # Carry each node's state through the aggregation on its diagonal entry to avoid a second join.
    is_diagonal = F.col("code") == F.col("other")
    state_aggs = (
        F.max(F.when(is_diagonal, F.col(name))).alias(name)
        for name in [*_STATE_COLUMNS, "probe"]
    )
    return (
        system.select(*_NODE_KEY, "other", "weight")
        .join(preconditioned, _NODE_KEY)
        .groupBy("date", F.col("other").alias("code"))
        .agg(*state_aggs, F.sum(F.col("weight") * F.col("probe")).alias("echo"))
    )


def _compute_convergence_stats(state: DataFrame) -> DataFrame:
    norm_sq = F.sum(F.col("residual") * F.col("probe"))
    initial_norm_sq = F.coalesce(F.max("initial_size"), norm_sq)
    return state.groupBy("date").agg(
        norm_sq.alias("size"),
        initial_norm_sq.alias("initial_size"),
        F.sum(F.col("echo") * F.col("probe")).alias("curvature"),
        ((norm_sq > initial_norm_sq * RESIDUAL_TOLERANCE) | F.isnan(norm_sq)).alias(
            "going"
        ),
    )


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Run one iteration of the Chronopoulos-Gear variant, which needs only one reduction."""
    norm_sq = F.col("size")
    momentum = F.col("momentum")
    step_size = F.col("step")
    curvature = F.col("curvature") - F.zeroifnull(
        momentum * norm_sq / F.col("last_step")
    )
    direction = F.col("probe") + momentum * F.col("direction")
    matvec = F.col("echo") + momentum * F.col("response")
    return (
        state.withColumn("momentum", F.zeroifnull(norm_sq / F.col("last_size")))
        .withColumn("step", norm_sq / curvature)
        .select(
            *_NODE_KEY,
            "block",
            "initial_size",
            (F.col("residual") - step_size * matvec).alias("residual"),
            (F.col("log_value") + step_size * direction).alias("log_value"),
            direction.alias("direction"),
            matvec.alias("response"),
            norm_sq.alias("last_size"),
            step_size.alias("last_step"),
        )
    )
