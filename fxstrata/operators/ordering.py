"""Order-dependent operations on skewed logs, where one key may hold most of the rows.

A plain window sends all rows of a key to one task. Instead, `split_hot_keys` splits hot keys
into consecutive chunks, and `scan` runs the window within each chunk and propagates one summary
row per chunk to the others. The result is identical to that of the plain window.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxstrata.session import HOT_KEY_ROWS, TASK_INPUT_BYTES
from fxstrata.sources.files import input_bytes
from fxstrata.sources.scratch import materialize

CHUNK = "chunk"

# Sorting this multiple of the target task input takes about as much memory as buffering a file split.
_MAX_PARTITIONS_PER_CORE = 16


def latest_rows(
    rows: DataFrame, keys: list[str], order: list[str], count: int = 1
) -> DataFrame:
    """Return the latest `count` rows per key, ranked by `order`.

    Spark also applies this limit before the shuffle, so a hot key sends few rows per task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = rows.withColumn("recency", F.row_number().over(newest_first))
    return ranked.filter(F.col("recency") <= count).drop("recency")


def sort_small_result(rows: DataFrame, *order: str) -> DataFrame:
    """Sort a small result that is expensive to compute.

    A sort reads its input twice, first to sample range bounds. The shuffle avoids recomputing it.
    """
    return rows.hint("rebalance").orderBy(*order)


def repartition_for_window(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition `rows` for windows over `keys`, scaling the partition count with input size.

    By default Spark sizes partitions by compressed bytes and caps their number at the session's
    shuffle partitions, but a task holds all its rows uncompressed, once per sort. Chunks
    created by `split_hot_keys` are included in the partition key.

    Above the bypass merge threshold, each map task buffers all its rows instead of streaming them.
    The count is therefore capped at that threshold for as long as larger tasks need less memory.
    """
    spark = rows.sparkSession
    keys = keys + _chunk_columns(rows)
    num_partitions = math.ceil(input_bytes(rows) / TASK_INPUT_BYTES.get(spark))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    cores = spark.sparkContext.defaultParallelism
    if (
        cores
        < bypass_threshold
        < num_partitions
        <= bypass_threshold * _MAX_PARTITIONS_PER_CORE
    ):
        num_partitions = bypass_threshold
    return rows.repartition(num_partitions, *keys) if num_partitions > cores else rows


def split_hot_keys(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    digest: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Split hot keys into chunks for `scan`. Runs a job to count `keys`, which must be non-null.

    If there are hot keys, a `chunk` column is added that increases with `order` within them and is
    null for other keys. Put expensive per-row work in `digest`, which processes each row only once.
    Pass `counts` (the keys and their `count`) to avoid reading `rows` to count them.
    """
    spark = rows.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_key_counts = counts.filter(F.col("count") > threshold).persist()
    try:
        hot_row_count = hot_key_counts.agg(F.sum("count")).first()[0]
        if not hot_row_count:
            return digest(rows)
        hot_keys = materialize(hot_key_counts)
    finally:
        hot_key_counts.unpersist()

    target_chunks = max(
        math.ceil(hot_row_count / threshold), spark.sparkContext.defaultParallelism
    )
    num_chunks = min(target_chunks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partitioned = rows.join(hot_keys, keys, "left_semi").repartitionByRange(
        num_chunks, *keys, *order
    )
    # Range bounds are resampled on every evaluation, so materialize to keep the chunks stable.
    chunked = materialize(digest(partitioned).withColumn(CHUNK, F.spark_partition_id()))
    unchunked = digest(rows.join(hot_keys, keys, "left_anti"))
    return unchunked.unionByName(chunked, allowMissingColumns=True)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before or after the current row, excluding that row.

    `fold` aggregates over `frame`. `summarize_chunk` aggregates a whole chunk from its values
    and their positions. `combine` merges the result within a chunk with that of the other chunks.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize_chunk: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc
    frame: tuple[int, int] = (Window.unboundedPreceding, -1)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null `value` in preceding rows."""
    return RunningAggregate(
        value, _last_non_null, _non_null_by_position(F.max_by), F.coalesce
    )


def first_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null `value` in following rows."""
    return RunningAggregate(
        value, _last_non_null, _non_null_by_position(F.min_by), F.coalesce, F.desc
    )


def lead_non_null(value: Column) -> RunningAggregate:
    """Build `first_after` using `lead`, so it shares a sort with aggregates over preceding rows."""
    return replace(
        first_after(value), fold=_lead_ignore_nulls, direction=F.asc, frame=(1, 1)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum `value` in preceding rows."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), F.greatest)


def max_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum `value` in following rows."""
    return replace(max_before(value), direction=F.desc)


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of `value` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda local_sum, carry: F.zeroifnull(local_sum) + F.zeroifnull(carry),
    )


def _last_non_null(values: Column) -> Column:
    return F.last(values, ignorenulls=True)


def _lead_ignore_nulls(values: Column) -> Column:
    # `F.lead` does not expose the final `ignoreNulls` argument.
    return F.call_function("lead", values, F.lit(1), F.lit(None), F.lit(True))


def _non_null_by_position(
    agg_func: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda values, position: agg_func(
        values, F.when(values.isNotNull(), position)
    )


def scan(
    rows: DataFrame, keys: list[str], order: list[str], **columns: RunningAggregate
) -> DataFrame:
    """Add `columns` as running aggregates per key, sorted by `order`, which must not have ties.

    `rows` must come from `split_hot_keys` with the same order and the same keys or a subset.
    """
    chunk_cols = _chunk_columns(rows)
    scanned = rows.withColumns(
        {
            name: agg.fold(agg.value).over(_build_window(keys + chunk_cols, order, agg))
            for name, agg in columns.items()
        }
    )
    if chunk_cols:
        scanned = scanned.join(
            _compute_chunk_carries(rows, keys, order, columns),
            keys + chunk_cols,
            "left",
        )
    combined = {
        name: agg.combine(
            F.col(name), F.col("carry")[name] if chunk_cols else F.lit(None)
        )
        for name, agg in columns.items()
    }
    return scanned.withColumns(combined).drop("carry")


def _chunk_columns(rows: DataFrame) -> list[str]:
    return [CHUNK] if CHUNK in rows.columns else []


def _compute_chunk_carries(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each chunk's `carry`: the aggregates propagated from other chunks of the same key."""
    summaries = [
        agg.summarize_chunk(agg.value, F.struct(*order)).alias(name)
        for name, agg in columns.items()
    ]
    carry_cols = [
        agg.fold(F.col(name)).over(_build_window(keys, [CHUNK], agg)).alias(name)
        for name, agg in columns.items()
    ]
    chunks = rows.filter(F.col(CHUNK).isNotNull()).groupBy(*keys, CHUNK).agg(*summaries)
    return chunks.select(*keys, CHUNK, F.struct(*carry_cols).alias("carry"))


def _build_window(
    keys: list[str], order: list[str], agg: RunningAggregate
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(agg.direction, order))
    return window.rowsBetween(*agg.frame)
