"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes each change to a staging directory, and a single rename publishes it as the table's
next numbered commit. Published commits are never modified or deleted. An optional commit tag
acts as an idempotency key, letting reruns detect completed work. Concurrent writers are not
supported.
"""

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxstrata.schemas import DATE, STRING, schema
from fxstrata.session import COMPACT_AFTER_MERGES
from fxstrata.sources.files import Location, to_exact_glob, file_stream

_log = logging.getLogger(__name__)

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(rows|changes)(?:-([A-Za-z0-9_.-]+))?")
_MONTH_COLUMN = "month_start"


@dataclass(frozen=True)
class Commit:
    """A published directory containing either plain `rows` or `changes` to earlier rows."""

    number: int
    kind: str
    tag: str | None
    path: str


@dataclass
class _Table:
    spark: SparkSession
    folder: str
    schema: StructType
    origin: str | None = field(default=None, kw_only=True)
    on_commit: Callable[[], None] | None = field(default=None, kw_only=True)

    def create(self) -> None:
        """Create the table if it does not exist."""
        Location(self.spark, self.folder).make_folder()

    def commits(self) -> list[Commit]:
        """List commits, oldest first. The files at `origin`, if set, count as the first commit."""
        commits = [Commit(1, "rows", None, self.origin)] if self.origin else []
        for name in Location(self.spark, self.folder).children():
            if match := _COMMIT_NAME_PATTERN.fullmatch(name):
                commits.append(
                    Commit(int(match[1]), match[2], match[3], f"{self.folder}/{name}")
                )
        return sorted(commits, key=lambda commit: commit.number)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def find(self, tag: str | None) -> Commit | None:
        """Return the first commit with `tag`, if any."""
        matching_commits = (commit for commit in self.commits() if commit.tag == tag)
        return next(matching_commits, None) if tag else None

    def scan(
        self, commits: list[Commit], read_schema: StructType | None = None
    ) -> DataFrame:
        """Read the files in `commits`. The returned DataFrame is isolated from later commits."""
        read_schema = read_schema or self.schema
        if not commits:
            null_cols = [
                F.lit(None).cast(col.dataType).alias(col.name) for col in read_schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        df = self.spark.read.schema(read_schema).parquet(
            *(commit.path for commit in commits)
        )
        return df if _MONTH_COLUMN in read_schema.names else df.drop(_MONTH_COLUMN)

    def _publish(self, df: DataFrame, kind: str, tag: str | None, after: int) -> Commit:
        next_version = after + 1
        name = f"{next_version:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        staging_dir = f"{self.folder}/_staging-{uuid.uuid4().hex}"
        df.write.parquet(
            staging_dir,
            partitionBy=_MONTH_COLUMN if _MONTH_COLUMN in df.columns else None,
        )
        if self.version() != after:
            raise RuntimeError(
                f"another job wrote to {self.folder} meanwhile; run this one again"
            )
        commit = Commit(next_version, kind, tag, f"{self.folder}/{name}")
        Location(self.spark, staging_dir).rename(commit.path)
        _log.info("published %s", commit.path)
        if self.on_commit:
            self.on_commit()
        return commit


@dataclass
class AppendTable(_Table):
    """An append-only table whose contents are the union of all its commits."""

    def read(self) -> DataFrame:
        return self.scan(self.commits())

    def stream(self, **options: str | int) -> DataFrame:
        """Stream each row once: existing rows first, then subsequent appends."""
        reader = file_stream(self.spark, self.schema, **options)
        appended_df = reader.parquet(f"{self.folder}/[0-9]*")
        if not self.origin:
            return appended_df
        return reader.parquet(to_exact_glob(self.origin)).unionByName(appended_df)

    def append(
        self, df: DataFrame, tag: str | None = None, after: int | None = None
    ) -> DataFrame:
        """Append `df` unless `tag` is already committed, and return that commit's stored rows.

        `after` is the table version `df` was derived from. The write fails if that version is stale.
        """
        after = self.version() if after is None else after
        projected_df = df.select(*self.schema.names)
        return self.scan(
            [self.find(tag) or self._publish(projected_df, "rows", tag, after)]
        )


@dataclass
class KeyedTable(_Table):
    """A merge-on-read table with one row per non-null `key`.

    Reads apply subsequent merges to the latest full version. A merge writes only the changed
    rows, so its cost scales with the batch rather than the table. Files are sorted by the first
    key column, which lets filters on it skip most row groups. If that column is a date, set
    `monthly` to partition full versions by month.
    """

    key: list[str]
    monthly: bool = False

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read rows, optionally dated `start` to `end` inclusive, pruning other month partitions."""
        date_col = F.col(self.key[0])
        month_col = F.col(_MONTH_COLUMN)
        date_filter = month_filter = F.lit(True)
        if start:
            date_filter = date_col >= str(start)
            month_filter = month_col >= str(start.replace(day=1))
        if end:
            date_filter = date_filter & (date_col <= str(end))
            month_filter = month_filter & (month_col <= str(end))

        full_commits, merge_commits = self._live_commits()
        df = self.scan(
            full_commits,
            schema(self.schema, **{_MONTH_COLUMN: DATE}) if self.monthly else None,
        )
        if self.monthly:
            # The month is null in versions that were written without partitions.
            df = df.filter(month_col.isNull() | month_filter).drop(_MONTH_COLUMN)
        df = df.filter(date_filter)
        changes_df = self.scan(merge_commits).filter(date_filter)
        if not merge_commits or changes_df.isEmpty():
            return df
        latest_df = self._last_change_per_key(merge_commits).filter(date_filter)
        upserts_df = latest_df.filter(F.col("change_type") != "delete").select(
            *self.schema.names
        )
        # Rows that sort before every changed key, such as dates preceding a load, bypass the join.
        precedes_changes = (
            F.col(self.key[0]) < changes_df.select(F.min(self.key[0])).scalar()
        )
        unchanged_df = df.filter(~precedes_changes).join(
            changes_df, self.key, "left_anti"
        )
        return (
            df.filter(precedes_changes)
            .unionByName(unchanged_df)
            .unionByName(upserts_df)
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Commit `df` as a new full version of the table and return the stored rows."""
        df = df.select(*self.schema.names)
        sort_cols = self.key[:1]
        if self.monthly:
            df = df.withColumn(_MONTH_COLUMN, F.trunc(self.key[0], "month")).hint(
                "rebalance", _MONTH_COLUMN
            )
            sort_cols = [_MONTH_COLUMN, *sort_cols]
        sorted_df = df.sortWithinPartitions(*sort_cols)
        return self.scan([self._publish(sorted_df, "rows", tag, self.version())])

    def merge(self, changes_df: DataFrame, tag: str | None = None) -> DataFrame:
        """Apply one change per key: delete if `change_type` is 'delete', otherwise upsert.

        Extra columns are stored too, so the returned rows can also serve as a change feed.
        """
        commit = self._publish(changes_df, "changes", tag, self.version())
        if len(self._live_commits()[1]) >= COMPACT_AFTER_MERGES.get(self.spark):
            self.replace(self.read(), tag)
        return self.scan([commit], changes_df.schema)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert `df` by key and return the stored rows."""
        return self.merge(df.withColumn("change_type", F.lit("upsert")), tag).drop(
            "change_type"
        )

    def superseded(self) -> list[str]:
        """List commit paths that new reads no longer use, for retention. Excludes `origin`."""
        full_commits, _ = self._live_commits()
        stale_commits = (
            c
            for c in self.commits()
            if full_commits and c.number < full_commits[0].number
        )
        return [c.path for c in stale_commits if c.path != self.origin]

    def _live_commits(self) -> tuple[list[Commit], list[Commit]]:
        commits = self.commits()
        full_commits = [c for c in commits if c.kind == "rows"][-1:]
        return full_commits, [
            c for c in commits if not full_commits or c.number > full_commits[0].number
        ]

    def _last_change_per_key(self, merge_commits: list[Commit]) -> DataFrame:
        change_schema = schema(self.schema, change_type=STRING)
        if len(merge_commits) == 1:
            return self.scan(merge_commits, change_schema)
        commit_dfs = (
            self.scan([commit], change_schema).withColumn(
                "commit", F.lit(commit.number)
            )
            for commit in merge_commits
        )
        latest = F.max_by(F.struct(*change_schema.names), "commit").alias("last")
        return (
            reduce(DataFrame.unionByName, commit_dfs)
            .groupBy(*self.key)
            .agg(latest)
            .select("last.*")
        )
