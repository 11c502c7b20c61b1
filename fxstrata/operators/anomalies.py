"""Detect rates that pass validation but are anomalous relative to their pair's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.dates import weekdays_between
from fxstrata.functions.series import (
    ordered_pair_window,
    cumulative_pair_window,
    lag_by_pair,
)
from fxstrata.operators.ordering import repartition_for_window
from fxstrata.schemas import PAIR, RATE_KEY


def find_publication_gaps(silver: DataFrame) -> DataFrame:
    """Find consecutive rows of a pair that are separated by missing weekdays.

    A daily change across such a gap spans more than one weekday.
    """
    intervals = repartition_for_window(silver, PAIR).select(
        *PAIR,
        lag_by_pair("date").alias("previous_date"),
        F.col("date").alias("next_date"),
        lag_by_pair("exchange_rate").alias("previous_rate"),
        F.col("exchange_rate").alias("next_rate"),
    )
    missing_weekdays = weekdays_between(F.col("previous_date"), F.col("next_date"))
    return intervals.filter(missing_weekdays > 0).select(
        *PAIR,
        "previous_date",
        "next_date",
        missing_weekdays.alias("missing_weekdays"),
        "previous_rate",
        "next_rate",
    )


def find_constant_rate_runs(silver: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least `min_rows` consecutive rows with the same rate.

    A run is `ongoing` if it includes the pair's latest row.
    """
    rate = F.col("exchange_rate")
    row_number = F.col("row")
    boundary_cols = {
        "row": F.row_number().over(ordered_pair_window()),
        "opens": ~rate.eqNullSafe(lag_by_pair(rate)),
        "next_rate": F.lead(rate).over(ordered_pair_window()),
    }
    run_start_cols = {
        f"start_{name}": F.max(F.when(F.col("opens"), F.col(name))).over(
            cumulative_pair_window()
        )
        for name in ("row", "date")
    }
    # Forward-fill each run's start to its last row to avoid holding a table of all runs.
    return (
        repartition_for_window(silver, PAIR)
        .withColumns(boundary_cols)
        .withColumns(run_start_cols)
        .filter(~rate.eqNullSafe(F.col("next_rate")))
        .select(
            *PAIR,
            "start_date",
            F.col("date").alias("end_date"),
            (row_number - F.col("start_row") + 1).cast("long").alias("observations"),
            rate,
            F.isnull("next_rate").alias("ongoing"),
        )
        .filter(F.col("observations") >= min_rows)
    )


def with_local_median(silver: DataFrame, reach: int) -> DataFrame:
    """Add `local_median`, the centered rolling median over `reach` rows on either side.

    Also adds `local_rows`, the number of rows in the window.
    """
    offsets = range(-reach, reach + 1)
    window_rates = [
        F.lag("exchange_rate", offset).over(ordered_pair_window()) for offset in offsets
    ]
    row_count = F.count("*").over(ordered_pair_window().rowsBetween(-reach, reach))
    # Sort descending so that nulls from offsets outside the pair's history come last.
    ranked = repartition_for_window(silver, PAIR).withColumns(
        {
            "ranked": F.sort_array(F.array(*window_rates), asc=False),
            "local_rows": row_count,
        }
    )
    upper = F.get("ranked", F.shiftright(F.col("local_rows") - 1, 1).cast("int"))
    lower = F.get("ranked", F.shiftright("local_rows", 1).cast("int"))
    return ranked.withColumn("local_median", upper / 2 + lower / 2).drop("ranked")


def find_spikes(silver: DataFrame, factor: float = 2.0, reach: int = 3) -> DataFrame:
    """Find rates more than `factor` times above or below their rolling median.

    This catches errors such as misplaced decimal points.
    """
    rate = F.col("exchange_rate")
    median = F.col("local_median")
    direction = F.when(rate > median * factor, "high").when(
        rate < median / factor, "low"
    )
    return (
        with_local_median(silver, reach)
        .filter((F.col("local_rows") >= 3) & direction.isNotNull())
        .select(*RATE_KEY, rate, median, direction.alias("direction"))
    )
