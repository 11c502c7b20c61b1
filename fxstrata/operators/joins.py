"""Joins that handle key skew on the left side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.session import BROADCAST_KEYS

_MAX_LIMIT = 2**31 - 1


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Check by row count whether a table of short keys is small enough to broadcast.

    Spark only knows the size of an aggregated table after it starts shuffling the other side.
    """
    return keys_df.count() <= BROADCAST_KEYS.get(keys_df.sparkSession)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join a skewed `df` to a computed `lookup_df` that has few rows per key.

    Adaptive query execution broadcasts `lookup_df` if it is small, and otherwise splits the skewed
    partitions of `df`. Splitting requires both sides to come directly from a shuffle, which
    the rebalance hint ensures even if `lookup_df` was just grouped by the same keys.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def as_of(
    requests: DataFrame, series: DataFrame, keys: list[str], date_col: str
) -> DataFrame:
    """As-of join each request to the latest `series` row on or before its `requested_date`.

    A null `requested_date` matches the latest row, and unmatched requests get nulls.
    `series` must have one row per key and date. Requests are deduplicated by key and date before
    the window, so partition size is bounded by the date range regardless of request volume.
    """
    value_cols = [name for name in series.columns if name not in keys]
    dated_requests = requests.withColumn(
        "day", F.coalesce(F.unix_date("requested_date"), F.lit(_MAX_LIMIT))
    )
    request_keys = dated_requests.select(*keys, "day").distinct()
    series_rows = series.select(
        *keys, F.unix_date(date_col).alias("day"), F.struct(*value_cols).alias("row")
    )

    is_request = F.col("row").isNull()
    window = Window.partitionBy(*keys).orderBy("day", is_request)
    effective_row = F.last("row", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        series_rows.unionByName(request_keys, allowMissingColumns=True)
        .withColumn("in_force", effective_row)
        .filter(is_request)
        .select(*keys, "day", "in_force.*")
    )
    return lookup(dated_requests, matches, [*keys, "day"]).drop("day")
