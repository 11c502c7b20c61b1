"""Publish user-facing outputs: the rate sheet, the rate quarantine and the forecast report."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_TARGETS
from fxstrata.models import forecast
from fxstrata.operators import crosses, quality, silver
from fxstrata.schemas import DATE, DOUBLE, SNAPSHOT_KEY, STRING, schema
from fxstrata.store import RateStore

_log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_rate_sheet(
    bronze: DataFrame, folder: str, targets: Sequence[str] = DEFAULT_TARGETS
) -> None:
    """Write the rate sheet to a new folder of CSV files with headers."""
    crosses.pivot_rates(silver.cleaned_snapshots(bronze), targets).write.options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_rate_sheet(
    spark: SparkSession, folder: str, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Read a rate sheet written by `export_rate_sheet`."""
    sheet_schema = schema(
        date=DATE, base_currency=STRING, **{code.lower(): DOUBLE for code in targets}
    )
    sheet = (
        spark.read.schema(sheet_schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(folder)
    )
    # The CSV reader turns empty strings into nulls. A base is never null, so restore them.
    return sheet.withColumn("base_currency", F.coalesce("base_currency", F.lit("")))


def quarantine_dropped_rates(store: RateStore) -> DataFrame:
    """Overwrite `dropped_rates` with the entries currently excluded from Silver and return it."""
    dropped = quality.dropped_rates(store.raw_rates())
    table = store.table(
        "dropped_rates", dropped.schema, [*SNAPSHOT_KEY, "target_currency"]
    )
    return table.replace(dropped)


def backtest_forecast(store: RateStore, cutoff: dt.date) -> DataFrame:
    """Return backtest predictions. Error metrics are logged and written to `forecast_errors`."""
    predictions = forecast.backtest(store.cleaned_rates(), cutoff)
    errors = forecast.backtest_errors(predictions)
    report = store.table("forecast_errors", errors.schema, ["forecast"]).replace(errors)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "backtest from %s: %s", cutoff, [row.asDict() for row in report.take(2)]
        )
    return predictions
