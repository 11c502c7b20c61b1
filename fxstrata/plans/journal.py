"""Audit log for daily loads and backfills, and a quarantine for unparseable input lines."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fxstrata.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, schema
from fxstrata.sources.tables import AppendTable
from fxstrata.store import RateStore

_RUN_SCHEMA = schema(job=STRING, run_at=TIMESTAMP)

_OUTCOMES_SCHEMA = schema(
    _RUN_SCHEMA,
    base_currency=STRING,
    date=DATE,
    status=STRING,
    bronze_date=DATE,
    actual_date=DATE,
    error=STRING,
    rows_in_silver=BIGINT,
    filtered_out=ArrayType(STRING),
    not_returned=ArrayType(STRING),
)

_COUNTS_SCHEMA = schema(
    _RUN_SCHEMA,
    base_currency=STRING,
    days=INT,
    loaded=BIGINT,
    skipped_non_trading_day=BIGINT,
    error=BIGINT,
)


class Journal:
    """Append-only audit log of each run's load outcomes and data quality results.

    A run writes its audit records before its snapshots, under the same tag. Records with no
    matching Bronze commit belong to an interrupted run and are excluded from reads.
    """

    def __init__(self, store: RateStore):
        self._bronze = store.bronze
        self._outcomes = store.log("load_outcomes", _OUTCOMES_SCHEMA)
        self._tallies = store.log("backfill_tallies", _COUNTS_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return one row per run, base and date, with its error or data quality results."""
        return self._finished(self._outcomes)

    def tallies(self) -> DataFrame:
        """Return counts of loaded, skipped and failed dates per backfill and base."""
        return self._finished(self._tallies)

    def record(
        self,
        job: str,
        run_at: dt.datetime,
        tag: str | None,
        outcomes: DataFrame,
        counts: DataFrame | None = None,
    ) -> None:
        """Record a run. `tag` identifies its upcoming Bronze append, or is None if there is none."""
        not_returned = F.array_except("missing_currencies", "filtered_out")
        enriched_outcomes = outcomes.withColumn("not_returned", not_returned)
        for table, df in ((self._outcomes, enriched_outcomes), (self._tallies, counts)):
            if df is not None:
                audit_records = df.withColumns(
                    {"job": F.lit(job), "run_at": F.lit(run_at)}
                )
                table.append(
                    table.scan([]).unionByName(audit_records, allowMissingColumns=True),
                    tag,
                )

    def _finished(self, table: AppendTable) -> DataFrame:
        committed_tags = {None, *(commit.tag for commit in self._bronze.commits())}
        return table.scan(
            [commit for commit in table.commits() if commit.tag in committed_tags]
        )


def unreadable_lines(store: RateStore, job: str) -> AppendTable:
    """Return the quarantine table of lines `job` could not parse, each with its source `file`."""
    return store.log(f"unreadable_lines/{job}", schema(file=STRING, line=STRING))


def quarantine_lines(store: RateStore, job: str, lines: DataFrame) -> None:
    """Append lines from `Landing.unreadable_lines` that are not yet quarantined for `job`."""
    quarantine = unreadable_lines(store, job)
    new_lines = lines.distinct().join(quarantine.read(), ["file", "line"], "left_anti")
    if not new_lines.isEmpty():
        quarantine.append(new_lines)
