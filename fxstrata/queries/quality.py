"""Bronze audits and data quality checks on served rates."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.operators import anomalies, audit, crosses, dimensions, quality, revisions
from fxstrata.plans import publish
from fxstrata.queries.common import (
    AS_OF,
    read_bronze,
    read_dimensions,
    read_all_pulls,
    read_silver,
    read_snapshots,
    create_seeded_store,
    tables,
)

# Default validation checks, as (date, base currency, unnormalized expected codes).
SNAPSHOT_CHECKS = {
    "usual": ("2024-01-15", "USD", ["UZS", "RUB", "EUR", "GBP"]),
    "typed": ("2023-11-07", "USD", ["gbp", "GBP", "Uzs", " eur"]),
    "other_base": ("2024-01-22", "GBP", ["USD", "EUR"]),
    "lower_base": ("2024-01-26", "usd", ["EUR"]),
    "empty": ("2024-01-26", "USD", []),
}


def silver_quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Report completeness per load. Every configured base should have yesterday's snapshot."""
    yesterday = as_of.date() - dt.timedelta(days=1)
    return quality.quality_report(
        *tables(spark, data_dir, "raw_rates", "load_settings"), yesterday
    )


def validate_one_snapshot(
    spark: SparkSession, data_dir: str, checks: Mapping[str, tuple] = SNAPSHOT_CHECKS
) -> DataFrame:
    """Run named checks, each validating one date and base against a list of expected codes."""
    store = create_seeded_store(spark, data_dir)
    results = (
        store.validate(*check).select(F.lit(name).alias("check_name"), "*")
        for name, check in checks.items()
    )
    return reduce(DataFrame.union, results)


def missing_currency_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each missing currency as filtered out or never returned by the feed."""
    return quality.missing_currency_reasons(
        *tables(spark, data_dir, "raw_rates", "load_settings")
    )


def invalid_rate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the entries dropped from Silver and return them with their rejection reasons."""
    return publish.quarantine_dropped_rates(create_seeded_store(spark, data_dir))


def dimension_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency codes and dates in Silver that are missing from the dimension tables."""
    return dimensions.find_missing_dimension_keys(
        read_silver(spark, data_dir), *read_dimensions(spark, data_dir)
    )


def bronze_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pulls and snapshots per rate date and in total."""
    return audit.pull_counts(read_bronze(spark, data_dir))


def bronze_winning_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw pull for each served date and base currency."""
    return audit.latest_snapshot_audit(read_bronze(spark, data_dir))


def bronze_repull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate pulls and revisions per base currency."""
    return audit.repull_audit(read_all_pulls(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts per base currency and month."""
    return audit.layer_reconciliation(read_bronze(spark, data_dir))


def load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze ingestion latency per base currency and month."""
    return audit.load_delays(read_bronze(spark, data_dir))


def quoted_currency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies added to or removed from each base's snapshots."""
    return audit.quoted_code_changes(read_bronze(spark, data_dir))


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each rate with its validity period."""
    return revisions.rate_versions(read_all_pulls(spark, data_dir))


def rate_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, size and delay of revisions to initial rates, per base and month."""
    return revisions.revision_impact(read_all_pulls(spark, data_dir))


def pair_publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more weekdays in each pair's history."""
    return anomalies.find_publication_gaps(read_silver(spark, data_dir))


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive rows with an unchanged rate."""
    return anomalies.find_constant_rate_runs(read_silver(spark, data_dir))


def rate_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates more than twice or less than half the median of neighbouring rates."""
    return anomalies.find_spikes(read_silver(spark, data_dir))


def inverse_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether rates quoted in both directions are reciprocal."""
    return crosses.check_inverse_rates(read_silver(spark, data_dir))


def triangle_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether direct rates match the cross rates implied by a third currency."""
    return crosses.check_triangular_consistency(read_snapshots(spark, data_dir))
