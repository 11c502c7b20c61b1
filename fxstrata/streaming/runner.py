"""Helpers for starting streaming queries that write micro-batches to a store."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxstrata.sources.files import Location
from fxstrata.sources.scratch import ScratchTable, scratch_scope
from fxstrata.sources.tables import KeyedTable
from fxstrata.store import RateStore

STATE_PARTITIONS = "spark.fxstrata.statePartitions"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_start_lock = threading.Lock()


def deduplicate_stream(
    stream_df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate a stream by `key` and apply `transform` to its records.

    A first pass salts the key with the input partition ID, spreading a hot key's duplicates
    across tasks before the global pass. `transform` must be row-wise and preserve the key.
    """
    salted_df = stream_df.withColumn("salt", F.spark_partition_id()).dropDuplicates(
        [key, "salt"]
    )
    return transform(salted_df.drop("salt")).dropDuplicates([key])


def process_batches(
    store: RateStore,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a tag that is stable across replays.

    The batch is materialized first. This commits the stream's state exactly once and lets the
    handler reread it in the store's session, where AQE adapts joins to size and skew.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                ScratchTable(batch_df, reader=store.spark).rows,
                _build_batch_tag(store, name, batch_id),
            )

    return _start_query(store, name, stream_df, "append", on_batch, every)


def publish_updates(
    store: RateStore,
    name: str,
    aggregated_df: DataFrame,
    table: KeyedTable,
    every: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into `table`. A replay rewrites the same rows."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, _build_batch_tag(store, name, batch_id))

    return _start_query(store, name, aggregated_df, "update", on_batch, every)


def _build_batch_tag(store: RateStore, name: str, batch_id: int) -> str:
    """Build a commit tag that includes the query ID, as batch IDs reset with a new checkpoint."""
    metadata_json = Location(
        store.spark, f"{store.stream_checkpoint(name)}/metadata"
    ).read_text()
    return f"{name}-{json.loads(metadata_json)['id']}-{batch_id}"


def _start_query(
    store: RateStore,
    name: str,
    stream_df: DataFrame,
    output_mode: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that runs until stopped at the trigger interval `every`, e.g. '5 minutes'.

    Without `every`, the query processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _start_lock, _state_partitioning(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", store.stream_checkpoint(name))
            .foreachBatch(on_batch)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _state_partitioning(spark: SparkSession) -> Iterator[None]:
    """Set the number of state partitions for streams started inside the block.

    Spark fixes that number at the first start and never coalesces it, and each partition writes
    files in every batch. In local mode, the default is therefore capped at the number of cores.
    """
    sc = spark.sparkContext
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    default_partitions = int(original_partitions)
    if sc.master.startswith("local"):
        default_partitions = min(default_partitions, sc.defaultParallelism)
    spark.conf.set(
        _SHUFFLE_PARTITIONS, spark.conf.get(STATE_PARTITIONS, str(default_partitions))
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
