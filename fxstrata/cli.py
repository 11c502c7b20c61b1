"""Command-line interface for cron, an orchestrator or `spark-submit`. Each command runs one job."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fxstrata.functions.dates import utc_moment
from fxstrata.operators import gold, settings
from fxstrata.plans import (
    append,
    catalog,
    dimensions,
    journal,
    loading,
    publish,
    refresh,
)
from fxstrata.queries import catalogue
from fxstrata.session import build_session
from fxstrata.sources.dataset import Dataset
from fxstrata.sources.files import Location
from fxstrata.sources.landing import Landing
from fxstrata.store import RateStore
from fxstrata.streaming import ingest, monitoring, serving

_DOWNSTREAM_STREAMS = {
    "gold": serving.start_gold_upkeep,
    "board": serving.start_latest_board,
    "runs": monitoring.start_load_runs,
}

# The input table of each streaming job.
_STREAM_INPUT_TABLES = {
    "polls": "feed_responses",
    "revisions": "pending_snapshots",
    "conversions": "rate_requests",
    "health": "feed_responses",
    "alerts": "feed_responses",
}

_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "inputs": {"help": "dataset folder with the input tables, each as NAME.parquet"},
    "folder": {"help": "new folder to write"},
    "landed": {"help": "folder of landed responses, as JSON lines"},
    "statement": {"help": "SQL over the store's tables and views"},
    "query": {
        "choices": list(catalogue()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "namespace": {"help": "SQL namespace that gets the store's names"},
    "date": {"type": dt.date.fromisoformat, "help": "YYYY-MM-DD"},
    "base": {"help": "base currency, exactly as stored"},
    "codes": {"nargs": "*", "help": "currencies that the snapshot should have"},
    "job": {"choices": list(_STREAM_INPUT_TABLES)},
    "table": {"choices": list(_DOWNSTREAM_STREAMS)},
    "--adopt": {
        "metavar": "DATASET",
        "help": "start on top of this dataset without copying it",
    },
    "--copy": {"metavar": "DATASET", "help": "start with a copy of this dataset"},
    "--landing": {
        "metavar": "FOLDER",
        "help": "take the job's records from these JSON lines",
    },
    "--run-date": {
        "type": dt.date.fromisoformat,
        "help": "YYYY-MM-DD; default: today in UTC",
    },
    "--as-of": {
        "type": dt.datetime.fromisoformat,
        "help": "run time, for queries that have one",
    },
    "--days": {
        "type": int,
        "help": "days of history for every base; default: its own setting",
    },
    "--batch": {"help": "name under which these snapshots are appended only once"},
    "--strict": {
        "action": "store_true",
        "help": "write nothing if any snapshot is malformed",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "replace the tables instead of merging",
    },
    "--every": {
        "help": "keep running at this interval, e.g. '5 minutes'; default: catch up once"
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet, not a preview",
    },
}


class _Commands:
    """One method per command. Its docstring is the help text; it may return a DataFrame to show."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def init(self) -> None:
        """Create a store seeded with the default currencies. Existing data is preserved."""
        if self.args.adopt:
            RateStore.adopt(self._dataset(self.args.adopt), self.args.store)
        store = RateStore(self.spark, self.args.store).initialize()
        if self.args.copy:
            append.import_dataset(store, self._dataset(self.args.copy))
        dimensions.upsert_currencies(store)

    def build(self) -> DataFrame:
        """Populate a new store from responses in the landing zone."""
        return loading.build_from_landing(
            self.args.landed, RateStore(self.spark, self.args.store)
        )

    def daily(self) -> DataFrame:
        """Load each configured base's latest poll if its date is new."""
        return loading.run_daily_load(*self._load_inputs(), metadata=self._edits())

    def backfill(self) -> DataFrame:
        """Backfill each configured base. Shows status counts; --output writes per-date results."""
        outcomes = loading.run_backfill(
            *self._load_inputs(), self.args.days, metadata=self._edits()
        )
        return outcomes if self.args.output else outcomes.groupBy("status").count()

    def append(self) -> DataFrame:
        """Append pending snapshots of any date."""
        pending = self._records("pending_snapshots")
        return append.append_snapshots(
            self._store(), pending, batch=self.args.batch, strict=self.args.strict
        )

    def currencies(self) -> DataFrame:
        """Upsert manually maintained currency metadata, then add codes found only in the feed."""
        dimensions.upsert_currencies(self._store(), self._edits())
        return dimensions.sync_currency_list(
            self._store(), self._records("currency_lists")
        )

    def refresh(self) -> DataFrame:
        """Refresh the materialized Silver and Gold tables."""
        store = self._store()
        if self.args.rebuild or not store.silver.version():
            refresh.rebuild_silver(store)
            return refresh.rebuild_gold(store)
        refresh.refresh_silver(store)
        return refresh.refresh_gold(store)

    def stream(self) -> None:
        """Process incoming records as a stream, resuming from the job's last checkpoint."""
        store = self._store()
        trigger_interval = self.args.every
        match self.args.job:
            case "polls":
                inputs = self._arriving(), self._settings()
                job = ingest.start_poll_ingest(
                    store, *inputs, metadata=self._edits(), every=trigger_interval
                )
            case "revisions":
                job = ingest.start_revision_ingest(
                    store, self._arriving(), every=trigger_interval
                )
            case "conversions":
                job = serving.start_conversion_totals(
                    store, self._arriving(), every=trigger_interval
                )
            case "health":
                responses = self._arriving()
                job = monitoring.start_feed_health(
                    store, responses, every=trigger_interval
                )
            case "alerts":
                inputs = self._arriving(), self._settings()
                job = monitoring.start_quality_alerts(
                    store, *inputs, every=trigger_interval
                )
        if self.args.landing:
            landing = Landing(
                self.spark, self.args.landing, _STREAM_INPUT_TABLES[self.args.job]
            )
            quarantine_job = ingest.start_line_quarantine(
                store, self.args.job, landing, every=trigger_interval
            )
            if trigger_interval:
                return self.spark.streams.awaitAnyTermination()
            quarantine_job.awaitTermination()
        return job.awaitTermination()

    def follow(self) -> None:
        """Incrementally update a table from the stream of Bronze appends."""
        _DOWNSTREAM_STREAMS[self.args.table](
            self._store(), every=self.args.every
        ).awaitTermination()

    def journal(self) -> DataFrame:
        """Show the recorded outcomes of every daily load and backfill."""
        return journal.Journal(self._store()).outcomes()

    def validate(self) -> DataFrame:
        """Check one date and base against a list of currencies."""
        return self._store().validate(self.args.date, self.args.base, self.args.codes)

    def publish(self) -> None:
        """Register the store in the configured SQL catalog, for the lifetime of that catalog."""
        catalog.register_in_catalog(self._store(), self.args.namespace)

    def latest(self) -> DataFrame:
        """Show rate, change and average of every pair on the latest date."""
        store = self._store()
        return gold.latest_summary(store.raw_rates(), *store.dimensions())

    def sheet(self) -> None:
        """Export the rate sheet as CSV files."""
        publish.export_rate_sheet(self._store().raw_rates(), self.args.folder)

    def sql(self) -> DataFrame:
        """Run SQL against a store."""
        return self._store().sql(self.args.statement)

    def query(self) -> DataFrame:
        """Run a predefined query on a dataset."""
        query = catalogue()[self.args.query]
        if not self.args.as_of:
            return query(self.spark, self.args.inputs)
        if "as_of" not in inspect.signature(query).parameters:
            raise ValueError(f"{self.args.query} does not depend on a run time")
        return query(self.spark, self.args.inputs, as_of=utc_moment(self.args.as_of))

    def _existing(self, path: str) -> str:
        """Require `path` to exist, so a typo is not treated as an empty store or missing settings."""
        if not Location(self.spark, path).exists():
            raise ValueError(f"{path} does not exist")
        return path

    def _store(self) -> RateStore:
        return RateStore(self.spark, self._existing(self.args.store))

    def _dataset(self, path: str) -> Dataset:
        return Dataset(self.spark, self._existing(path))

    def _inputs(self) -> Dataset:
        return self._dataset(self.args.inputs)

    def _settings(self) -> DataFrame:
        if self._inputs().has("load_settings"):
            return self._inputs().read("load_settings")
        return settings.single_base_settings(self.spark)

    def _edits(self) -> DataFrame | None:
        inputs = self._inputs()
        return (
            inputs.read("currency_metadata")
            if inputs.has("currency_metadata")
            else None
        )

    def _records(self, table: str) -> DataFrame:
        if not self.args.landing:
            return self._inputs().read(table)
        landing = Landing(self.spark, self.args.landing, table)
        journal.quarantine_lines(
            self._store(), self.args.run.__name__, landing.unreadable_lines()
        )
        return landing.read()

    def _arriving(self) -> DataFrame:
        table = _STREAM_INPUT_TABLES[self.args.job]
        if self.args.landing:
            return Landing(self.spark, self.args.landing, table).stream()
        return self._inputs().stream(table)

    def _load_inputs(self) -> tuple[RateStore, DataFrame, DataFrame, dt.date | None]:
        return (
            self._store(),
            self._records("feed_responses"),
            self._settings(),
            self.args.run_date,
        )


_COMMAND_ARGUMENTS = {
    _Commands.init: "store --adopt --copy",
    _Commands.build: "store landed --output",
    _Commands.daily: "store inputs --landing --run-date --output",
    _Commands.backfill: "store inputs --landing --run-date --days --output",
    _Commands.append: "store inputs --landing --batch --strict --output",
    _Commands.currencies: "store inputs --landing --output",
    _Commands.refresh: "store --rebuild --output",
    _Commands.stream: "job store inputs --landing --every",
    _Commands.follow: "table store --every",
    _Commands.journal: "store --output",
    _Commands.validate: "store date base codes --output",
    _Commands.publish: "store namespace",
    _Commands.latest: "store --output",
    _Commands.sheet: "store folder",
    _Commands.sql: "store statement --output",
    _Commands.query: "query inputs --as-of --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fxstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMAND_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fxstrata").setLevel(logging.INFO)
    result = args.run(_Commands(build_session(), args))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
