"""Intermediate tables that survive executor loss.

They are written to a per-run subdirectory of the shared `spark.checkpoint.dir` directory.
Cleanup never deletes anything outside that subdirectory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fxstrata.sources.files import Location

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_HALF_ROW_GROUP_OPTIONS = {"parquet.block.size": 64 * 2**20}

_run_folders: dict[tuple[str, str | None], str] = {}
_active_scope: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _run_folders:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        parent_dir = checkpoint_dir or f"file:{tempfile.gettempdir()}"
        run_dir = Location(spark, f"{parent_dir}/fxstrata-{uuid.uuid4().hex}")
        run_dir.make_folder()
        run_dir.remove_at_exit()
        _run_folders[cache_key] = run_dir.qualified()
    return _run_folders[cache_key]


class ScratchTable:
    """A DataFrame materialized to Parquet. `rows` reads it back with its lineage truncated."""

    def __init__(
        self,
        df: DataFrame,
        reader: SparkSession | None = None,
        apart: str | None = None,
    ):
        self._spark = reader or df.sparkSession
        self._path = scratch_folder(self._spark, "rows")
        if apart:
            _write_partitioned(df, apart, self._path)
        else:
            df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)
        if (scope := _active_scope.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        """Delete the table's files. `rows` cannot be read afterwards."""
        Location(self._spark, self._path).remove()


def materialize(df: DataFrame, apart: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, giving later joins accurate size statistics.

    If given, `apart` is a boolean column to partition by, so filters on it prune partitions.
    """
    return ScratchTable(df, apart=apart).rows


def _write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write both partitions with concurrent writers to avoid a sort, each with half the buffer."""
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_CONCURRENT_WRITERS)
    conf.set(_MAX_CONCURRENT_WRITERS, "3")
    try:
        df.write.options(**_HALF_ROW_GROUP_OPTIONS).parquet(
            path, partitionBy=partition_col
        )
    finally:
        conf.set(_MAX_CONCURRENT_WRITERS, original_max_writers)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams use bounded storage."""
    tables: list[ScratchTable] = []
    token = _active_scope.set(tables)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for table in tables:
            table.discard()


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that materializes its steps, then delete its scratch tables except the result.

    No step reads the shuffle files of an earlier one, so Spark may free them as each step ends
    instead of waiting for garbage collection.
    """
    original_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_ENABLED)
    spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, "true")
    try:
        with scratch_scope():
            result = ScratchTable(job())
            _active_scope.get().remove(result)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, original_cleanup_setting)
    if (outer_scope := _active_scope.get()) is not None:
        outer_scope.append(result)
    return result.rows
