"""Persisted high-water marks that let loads avoid a full scan of the Bronze log."""

from pyspark.sql import DataFrame

from fxstrata.operators import bronze
from fxstrata.schemas import DATE, STRING, schema
from fxstrata.store import RateStore

_WATERMARKS_SCHEMA = schema(base_currency=STRING, stored_date=DATE, polled_date=DATE)


def get_current_watermarks(store: RateStore) -> DataFrame:
    """Update and return the Bronze high-water marks, reading only commits since the last call."""
    table = store.table("load_marks", _WATERMARKS_SCHEMA, ["base_currency"])
    applied_version = max((int(commit.tag) for commit in table.commits()), default=0)
    new_commits = [
        commit for commit in store.bronze.commits() if commit.number > applied_version
    ]
    if not new_commits:
        return table.read()
    watermarks = bronze.advance_high_water_marks(
        store.bronze.scan(new_commits), earlier=table.read()
    )
    return table.replace(watermarks, str(new_commits[-1].number))
