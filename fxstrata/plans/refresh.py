"""Materialized Silver and Gold tables, for stores too large to recompute them on every read.

Each write is tagged with its source table versions, for example `bronze-7_calendar-2`.
Refreshes are incremental: they apply only later commits, regardless of which job wrote them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.operators import gold, silver
from fxstrata.operators.bronze import drop_superseded_pulls
from fxstrata.schemas import RATE_KEY
from fxstrata.sources.scratch import materialize
from fxstrata.sources.tables import KeyedTable
from fxstrata.store import RateStore


def rebuild_silver(store: RateStore) -> DataFrame:
    """Fully rebuild the Silver table and return it."""
    tag = _build_version_tag(bronze=store.bronze.version())
    return store.silver.replace(store.cleaned_rates(), tag)


def rebuild_gold(store: RateStore) -> DataFrame:
    """Fully rebuild the Gold table and return it."""
    tag = _build_version_tag(
        bronze=store.bronze.version(), **_dimension_versions(store)
    )
    return store.gold.replace(store.aggregated_rates(), tag)


def refresh_silver(store: RateStore) -> DataFrame:
    """Merge new pulls into the Silver table and return the inserted, updated and deleted rates."""
    tag = _build_version_tag(bronze=store.bronze.version())
    latest_pulls = _get_new_latest_pulls(store, store.silver)
    changes = silver.compute_silver_changes(
        store.silver.read(*silver.replaced_date_range(latest_pulls)), latest_pulls
    )
    return _without_reloads(store.silver.merge(changes, tag)).select(
        *RATE_KEY, "change_type", "old_rate", F.col("exchange_rate").alias("new_rate")
    )


def current_silver(store: RateStore) -> DataFrame:
    """Return the up-to-date Silver table. Bronze is read only if it has unapplied commits."""
    if not store.silver.version():
        return rebuild_silver(store)
    if _last_applied_version(store.silver, "bronze") < store.bronze.version():
        refresh_silver(store)
    return store.silver.read()


def refresh_gold(store: RateStore) -> DataFrame:
    """Merge new pulls into the Gold table and return the rows whose rate or metrics changed."""
    tag = _build_version_tag(bronze=store.bronze.version())
    changes = merge_into_gold(store, _get_new_latest_pulls(store, store.gold), tag)
    return _without_reloads(changes).select(
        *RATE_KEY, "change_type", *gold.VALUE_COLUMNS
    )


def initialize_gold(store: RateStore, latest_pulls: DataFrame) -> None:
    """Write the first version of the Gold table from `latest_pulls`."""
    tag = _build_version_tag(**_dimension_versions(store))
    store.gold.replace(
        gold.aggregated_rates(silver.explode_rates(latest_pulls), *store.dimensions()),
        tag,
    )


def merge_into_gold(
    store: RateStore, latest_pulls: DataFrame, tag: str | None = None
) -> DataFrame:
    """Apply pending dimension updates to Gold, then replace snapshots with `latest_pulls`."""
    versions = _dimension_versions(store)
    if any(
        _last_applied_version(store.gold, name) < version
        for name, version in versions.items()
    ):
        dimension_updates = gold.get_dimension_updates(
            _get_dimension_update_candidates(store), *store.dimensions()
        )
        store.gold.upsert(dimension_updates, _build_version_tag(**versions))
    return store.gold.merge(
        gold.compute_gold_changes(store.gold.read, latest_pulls, *store.dimensions()),
        tag,
    )


def _get_dimension_update_candidates(store: RateStore) -> DataFrame:
    """Return all Gold rows if currencies changed, otherwise those in the added calendar range."""
    if _last_applied_version(store.gold, "currencies") < store.currencies.version():
        return store.gold.read()
    applied_version = _last_applied_version(store.gold, "calendar")
    new_dates = store.calendar.scan(
        [c for c in store.calendar.commits() if c.number > applied_version]
    )
    return store.gold.read(*new_dates.agg(F.min("date"), F.max("date")).first())


def _get_new_latest_pulls(store: RateStore, table: KeyedTable) -> DataFrame:
    commits = store.bronze.commits()
    applied_version = _last_applied_version(table, "bronze")
    new_pulls = store.bronze.scan(
        [commit for commit in commits if commit.number > applied_version]
    )
    return materialize(drop_superseded_pulls(new_pulls, store.bronze.scan(commits)))


def _without_reloads(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_type") != silver.RELOAD)


def _dimension_versions(store: RateStore) -> dict[str, int]:
    return {
        "currencies": store.currencies.version(),
        "calendar": store.calendar.version(),
    }


def _build_version_tag(**versions: int) -> str:
    return "_".join(f"{name}-{version}" for name, version in versions.items())


def _last_applied_version(table: KeyedTable, source: str) -> int:
    """Return the latest version of `source` recorded in the commit tags of `table`, or 0."""
    parts = (
        part for commit in table.commits() for part in (commit.tag or "").split("_")
    )
    source_versions = (part.partition("-") for part in parts)
    return max(
        (int(version) for name, _, version in source_versions if name == source),
        default=0,
    )
