"""Correlation and principal component analysis of each base's target currencies.

Each base's changes form a matrix, with a column per date and a row per target that has enough
changes. The number of dates is bounded by the calendar, but the number of targets is unbounded,
so targets are hash-partitioned into blocks and each task processes at most two blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.models import kernels
from fxstrata.models.features import MIN_OBSERVATIONS, clipped_changes
from fxstrata.operators.gold import daily_changes
from fxstrata.operators.joins import lookup
from fxstrata.schemas import PAIR
from fxstrata.sources.scratch import materialize

_BASE_KEY = ["base_currency"]


def change_correlations(
    silver: DataFrame, min_dates: int = MIN_OBSERVATIONS, block_targets: int = 256
) -> DataFrame:
    """Correlate the daily changes of a base's targets that share at least `min_dates` dates.

    The correlation is null if either target is constant on those dates. Each pair of blocks is
    processed in a separate task. `block_targets` sets the approximate number of targets per
    block and does not affect the result.
    """
    changes = daily_changes(silver).withColumnRenamed("rate_change_pct", "change")
    block_cols = "block", "partner"
    return (
        _assign_blocks(
            materialize(_build_change_histories(changes, min_dates)), block_targets
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"first_block": F.least(*block_cols), "last_block": F.greatest(*block_cols)}
        )
        .groupBy(*_BASE_KEY, "first_block", "last_block")
        .applyInArrow(
            lambda histories: kernels.compute_correlations(histories, min_dates),
            "base_currency string, target_a string, target_b string, "
            "observations bigint, correlation double",
        )
    )


def common_factor(silver: DataFrame, min_changes: int = MIN_OBSERVATIONS) -> DataFrame:
    """Compute each base's first principal component loadings and explained variance ratio.

    Targets with constant changes are excluded, and a base needs at least two remaining targets.
    Signs are normalized so that each base's largest-magnitude `loading` is positive.
    """
    has_variance = F.array_min("moves.change") < F.array_max("moves.change")
    histories = materialize(
        _build_change_histories(clipped_changes(silver), min_changes).filter(
            has_variance
        )
    )
    factors = (
        _reduce_with_tsqr(histories)
        .groupBy(*_BASE_KEY)
        .applyInArrow(
            kernels.leading_factor,
            "base_currency string, first_day int, weights array<double>, explained_share double",
        )
    )

    def add_weighted(acc: Column, entry: Column) -> Column:
        return acc + entry["change"] * F.get(
            "weights", entry["day"] - F.col("first_day")
        )

    loadings = materialize(
        lookup(histories, factors, _BASE_KEY, "inner").select(
            *PAIR,
            F.aggregate("moves", F.lit(0.0), add_weighted).alias("loading"),
            "explained_share"
        )
    )
    dominant_loading = F.min_by(
        "loading", F.struct(-F.abs("loading"), "target_currency")
    )
    signs = loadings.groupBy(*_BASE_KEY).agg(F.signum(dominant_loading).alias("sign"))
    signed_loading = (F.col("loading") * F.col("sign")).alias("loading")
    return lookup(loadings, signs, _BASE_KEY).select(
        *PAIR, signed_loading, "explained_share"
    )


def _build_change_histories(changes: DataFrame, min_changes: int) -> DataFrame:
    """Collect each pair's changes into a `moves` array, keeping pairs with `min_changes` or more."""
    history = F.collect_list(F.struct(F.unix_date("date").alias("day"), "change"))
    return (
        changes.groupBy(*PAIR)
        .agg(history.alias("moves"))
        .filter(F.size("moves") >= min_changes)
    )


def _assign_blocks(histories: DataFrame, block_size: int) -> DataFrame:
    """Hash each base's rows into blocks of about `block_size` rows.

    Adds the block ID as `block` and the base's block count as `blocks`.
    """
    block_counts = histories.groupBy(*_BASE_KEY).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("target_currency"), F.col("blocks"))
    return lookup(histories, block_counts, _BASE_KEY).withColumn("block", block_id)


def _reduce_with_tsqr(histories: DataFrame) -> DataFrame:
    """Reduce `histories` to at most two rows per base and calendar day, preserving its factors.

    Uses tall-and-skinny QR (TSQR): each pass replaces every block with its triangular factor,
    which has no more rows than there are days.
    """
    day_span = F.max(F.array_max("moves.day")) - F.min(F.array_min("moves.day")) + 1
    while True:
        shapes = histories.groupBy(*_BASE_KEY).agg(
            F.count("*").alias("rows"), day_span.alias("days")
        )
        max_rows, max_days = shapes.agg(F.max("rows"), F.max("days")).first()
        if max_rows is None or max_rows <= 2 * max_days:
            return histories
        blocks = _assign_blocks(histories, 2 * max_days).groupBy(*_BASE_KEY, "block")
        histories = materialize(
            blocks.applyInArrow(kernels.triangular_factor, histories.schema)
        )
