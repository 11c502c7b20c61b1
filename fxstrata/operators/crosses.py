"""Cross rates and consistency checks derived from quotes on the same date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BASE, DEFAULT_TARGETS
from fxstrata.functions.payloads import sorted_entries
from fxstrata.schemas import PAIR
from fxstrata.sources.scratch import materialize

# Relative tolerance for rate comparisons, needed because quotes are rounded.
TOLERANCE = 0.001


def cross_rates(snapshots: DataFrame) -> DataFrame:
    """Compute cross rates between all targets of a snapshot, with `from_currency < to_currency`.

    Each snapshot is exploded without a join or shuffle. The fan-out depends only on the number
    of quotes in a snapshot, not on the number of rows.
    """
    quotes = F.col("quotes")
    remaining_quotes = F.slice(quotes, F.col("place") + 2, F.size(quotes))
    return (
        snapshots.withColumn("quotes", sorted_entries(F.col("rates")))
        .select(
            "date",
            "base_currency",
            quotes,
            F.posexplode_outer(quotes).alias("place", "sold"),
        )
        .select(
            "date", "base_currency", "sold", F.explode(remaining_quotes).alias("bought")
        )
        .select(
            "date",
            "base_currency",
            F.col("sold.key").alias("from_currency"),
            F.col("bought.key").alias("to_currency"),
            (F.col("bought.value") / F.col("sold.value")).alias("cross_rate"),
        )
    )


def rebase_to_usd(snapshots: DataFrame) -> DataFrame:
    """Convert the rates of non-USD bases to units per USD through a `pivot_currency`.

    The pivot is USD if the base quotes it, otherwise the first code alphabetically that both quote.
    """
    base = F.col("base_currency")
    usd = F.lit(DEFAULT_BASE)
    pivot = F.col("pivot_currency")
    usd_snapshots = snapshots.filter(base == usd).select(
        "date", F.col("rates").alias("usd_rates")
    )
    common_codes = F.array_intersect(F.map_keys("rates"), F.map_keys("usd_rates"))
    pivot_expr = F.when(F.map_contains_key("rates", DEFAULT_BASE), usd).otherwise(
        F.array_min(common_codes)
    )
    usd_to_pivot = F.when(pivot == usd, 1.0).otherwise(
        F.try_element_at("usd_rates", pivot)
    )
    usd_rate = F.col("exchange_rate") / F.col("base_to_pivot") * F.col("usd_to_pivot")
    return (
        snapshots.filter(base != usd)
        .join(materialize(usd_snapshots), "date", "left")
        .withColumn("pivot_currency", pivot_expr)
        .withColumns(
            {
                "base_to_pivot": F.try_element_at("rates", pivot),
                "usd_to_pivot": usd_to_pivot,
            }
        )
        .select("*", F.explode("rates").alias("target_currency", "exchange_rate"))
        .select("date", *PAIR, "exchange_rate", pivot, usd_rate.alias("usd_rate"))
    )


def pivot_rates(
    snapshots: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Pivot rates to one lower-case column per target, dropping snapshots that have none."""
    columns = [
        F.try_element_at("rates", F.lit(code)).alias(code.lower()) for code in targets
    ]
    matching = snapshots.filter(
        F.arrays_overlap(F.map_keys("rates"), F.lit(list(targets)))
    )
    return matching.select("date", "base_currency", *columns)


def check_inverse_rates(silver: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Check that rates quoted in both directions on a date multiply to 1 within `tolerance`."""
    base, target, rate = (F.col(name) for name in (*PAIR, "exchange_rate"))
    return (
        silver.filter(base != target)
        .groupBy(
            "date",
            F.least(*PAIR).alias("currency_a"),
            F.greatest(*PAIR).alias("currency_b"),
        )
        .agg(
            F.max(F.when(base < target, rate)).alias("rate_ab"),
            F.max(F.when(base > target, rate)).alias("rate_ba"),
        )
        .withColumn("round_trip", F.col("rate_ab") * F.col("rate_ba"))
        .filter(F.col("round_trip").isNotNull())
        .withColumn("consistent", F.abs(F.col("round_trip") - 1) <= tolerance)
    )


def check_triangular_consistency(
    snapshots: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the days on which a rate implied via a third currency deviates from the direct rate.

    The two rate maps are joined only to quotes whose target has a snapshot that day, and then
    intersected. Only closed triangles produce rows, which limits fan-out for widely quoted codes.
    """
    base = F.col("base_currency")
    via = F.col("via_currency")
    target = F.col("target_currency")
    non_base_rates = F.map_filter("rates", lambda code, _: code != base)
    quoted = materialize(snapshots.withColumn("rates", non_base_rates))
    second_legs = quoted.select(
        "date", base.alias("via_currency"), F.col("rates").alias("onward")
    )
    first_legs = (
        quoted.select(
            "date", base, F.explode("rates").alias("via_currency", "first_rate")
        )
        .join(second_legs, ["date", "via_currency"], "left_semi")
        .join(quoted, ["date", "base_currency"])
    )
    common_codes = F.array_intersect(F.map_keys("rates"), F.map_keys("onward"))
    ratio = F.col("first_rate") * F.col("onward")[target] / F.col("rates")[target]
    return (
        first_legs.join(second_legs, ["date", "via_currency"])
        .withColumn("target_currency", F.explode(common_codes))
        .select(base, via, target, ratio.alias("ratio"))
        .groupBy(base, via, target)
        .agg(
            F.count("*").alias("days_compared"),
            F.count_if(F.abs(F.col("ratio") - 1) > tolerance).alias("days_off"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )
