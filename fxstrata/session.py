"""SparkSession defaults for these jobs, and library-specific tuning settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON parsing is CPU-intensive, so coalescing to 1 MB partitions can leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state retains every ID seen, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. Any other session produces the same results."""
    builder = SparkSession.builder.appName("fxstrata").config(
        map=_SPARK_DEFAULTS | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@dataclass(frozen=True)
class Threshold:
    """A configurable size threshold that affects execution plans but never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks before sorting.
HOT_KEY_ROWS = Threshold("spark.fxstrata.hotKeyRows", 200_000)

# Input file bytes per task, used to choose the number of partitions for sorting.
TASK_INPUT_BYTES = Threshold("spark.fxstrata.taskInputBytes", 2 * 2**20)

# Maximum number of keys to broadcast when filtering a large table without a shuffle.
BROADCAST_KEYS = Threshold("spark.fxstrata.broadcastKeys", 1_000_000)

# Approximate limit on quotes, and therefore currency codes, per solver block within a date.
SOLVER_BLOCK_CODES = Threshold("spark.fxstrata.solverBlockCodes", 2_000_000)

# A keyed table is compacted after this many merges since its last full version.
COMPACT_AFTER_MERGES = Threshold("spark.fxstrata.compactAfterMerges", 16)
