"""File stream helpers and Hadoop FileSystem operations that Spark does not expose."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_MAX_FILES_SAMPLED = 64


def file_stream(
    spark: SparkSession, schema: StructType, **options: str | int
) -> DataStreamReader:
    """Create a stream reader for files of any age, overriding Spark's one-week `maxFileAge`."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**options)
    )


def to_exact_glob(path: str) -> str:
    """Return a glob matching only `path`. File streams require a glob to read a single file."""
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def input_bytes(df: DataFrame) -> int:
    """Return the total size of `df`'s input files, estimated from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _MAX_FILES_SAMPLED + 1]
    sampled_bytes = sum(
        Location(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


class Location:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._class = partial(getattr, spark._jvm)
        self._as_path = self._class("org.apache.hadoop.fs.Path")
        self._path = self._as_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """The names directly inside this folder; none if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid several Py4J round trips per entry.
        statuses = self._system.listStatus(self._path)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def rename(self, target: str) -> None:
        """Move to `target`, which must not already exist."""
        destination = self._as_path(target)
        if self._system.exists(destination) or not self._system.rename(
            self._path, destination
        ):
            raise OSError(f"cannot rename {self.qualified()} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
