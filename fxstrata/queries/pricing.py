"""Currency conversions, and derived rates for dates and pairs that the feed does not quote."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstrata.models import consistency
from fxstrata.operators import (
    conversions,
    crosses,
    network,
    periods,
    revaluation,
    revisions,
)
from fxstrata.plans import publish
from fxstrata.queries.common import (
    AS_OF,
    read_bronze,
    read_all_pulls,
    read_requests,
    read_silver,
    read_snapshots,
    tables,
)
from fxstrata.schemas import PAIR
from fxstrata.sources.scratch import scratch_folder


def convert_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each requested amount at the rate effective on its date."""
    priced = conversions.price_requests(
        read_requests(spark, data_dir), read_silver(spark, data_dir)
    )
    return priced.select(
        "request_id", *PAIR, "rate_date", "exchange_rate", "converted_amount"
    )


def convert_amounts_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount, falling back to an inverse or USD cross rate for unquoted pairs."""
    return conversions.price_with_fallback(
        read_requests(spark, data_dir), read_silver(spark, data_dir)
    )


def restated_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and restated amounts for conversions whose rate was revised or withdrawn."""
    requests = read_requests(spark, data_dir)
    return revisions.restated_conversions(requests, read_all_pulls(spark, data_dir))


def request_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Report requested pairs with missing or stale rates, and their backfill start dates."""
    requests = conversions.filter_has_target(read_requests(spark, data_dir))
    priced = conversions.price_requests(requests, read_silver(spark, data_dir))
    return conversions.pricing_coverage(priced, as_of.date())


def month_end_revaluation(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Revalue each pair's cumulative position at month-end rates, with the unrealized gain."""
    (requests,) = tables(spark, data_dir, "rate_requests")
    return revaluation.month_end_revaluation(
        requests, read_silver(spark, data_dir), as_of.date()
    )


def approx_top_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that account for at least 0.5% of all requests."""
    return conversions.top_pairs(read_requests(spark, data_dir))


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates over weekends, holidays and gaps to cover every calendar day."""
    return periods.forward_fill_rates(read_silver(spark, data_dir))


def period_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and closing rates per month, quarter and year for accounting."""
    return periods.period_averages(read_silver(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross rates between the target currencies in each snapshot."""
    return crosses.cross_rates(read_snapshots(spark, data_dir))


def rebase_history_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase historical rates from other base currencies to USD."""
    return crosses.rebase_to_usd(read_snapshots(spark, data_dir))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each currency in USD using the shortest path through quoted pairs."""
    return network.conversion_routes(read_silver(spark, data_dir))


def consistent_usd_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-fit USD rate per currency and date from all quotes on that date."""
    return consistency.consistent_usd_values(read_silver(spark, data_dir))


def wide_rate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV rate sheet with one column per default target, then read it back."""
    output_dir = scratch_folder(spark, "sheet")
    publish.export_rate_sheet(read_bronze(spark, data_dir), output_dir)
    return publish.read_rate_sheet(spark, output_dir)
