"""Audit reports for the Bronze log: pull counts, load delays, revisions and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.dates import SECONDS_PER_DAY
from fxstrata.functions.payloads import (
    evaluate_once,
    rate_entries,
    rates_fingerprint,
    snapshot_rates,
)
from fxstrata.operators.bronze import get_latest_pulls
from fxstrata.operators.ordering import last_before, scan, split_hot_keys
from fxstrata.operators.quality import with_codes
from fxstrata.schemas import PULL_ORDER, RATE_KEY, SNAPSHOT_KEY

# A snapshot is on time if it is loaded by the end of the day after its date.
LATE_AFTER_SECONDS = 2 * SECONDS_PER_DAY


def pull_counts(bronze: DataFrame) -> DataFrame:
    """Count pulls and snapshots per rate date, with a grand total under period 'all'."""
    daily_counts = bronze.groupBy("fetch_date").agg(
        F.count("*").alias("pulls"),
        F.count_distinct("base_currency").alias("snapshots"),
        F.max("inserted_at").alias("last_inserted_at"),
    )
    total = daily_counts.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("pulls")).alias("pulls"),
        F.zeroifnull(F.sum("snapshots")).alias("snapshots"),
        F.max("last_inserted_at").alias("last_inserted_at"),
    )
    periods = daily_counts.withColumn("period", F.col("fetch_date").cast("string"))
    return periods.select(*total.columns).unionByName(total)


def latest_snapshot_audit(bronze: DataFrame) -> DataFrame:
    """Return the latest pull for each date and base, with the number of pulls it `superseded`."""
    latest_pull = F.max_by(
        F.struct("id", "inserted_at", "raw_json"), F.struct(*PULL_ORDER)
    )
    return (
        bronze.groupBy(*SNAPSHOT_KEY)
        .agg(latest_pull.alias("winner"), (F.count("*") - 1).alias("superseded"))
        .select(*SNAPSHOT_KEY, "winner.*", "superseded")
    )


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Reconcile Bronze input counts with Silver output counts per base and month."""
    latest_pulls = latest_snapshot_audit(bronze).withColumn(
        "entries", rate_entries(F.col("raw_json"))
    )
    entries_in = F.zeroifnull(F.sum(F.array_size("quoted_codes")))
    silver_rows = F.sum(F.size("valid_codes"))
    return (
        with_codes(latest_pulls)
        .groupBy("base_currency", F.trunc("fetch_date", "month").alias("month_start"))
        .agg(
            (F.count("*") + F.sum("superseded")).alias("bronze_rows"),
            F.sum("superseded").alias("superseded_rows"),
            F.count_if(F.col("quoted_codes").isNull()).alias("unreadable_snapshots"),
            entries_in.alias("entries_in"),
            (entries_in - silver_rows).alias("entries_dropped"),
            silver_rows.alias("silver_rows"),
        )
    )


def load_delays(bronze: DataFrame) -> DataFrame:
    """Summarize the delay from 00:00 UTC on each rate date to its first pull, per base and month."""
    midnight = F.unix_date("fetch_date").cast("long") * SECONDS_PER_DAY
    return (
        bronze.groupBy(*SNAPSHOT_KEY)
        .agg((F.unix_seconds(F.min("inserted_at")) - midnight).alias("delay"))
        .groupBy("base_currency", F.trunc("fetch_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(F.col("delay") >= LATE_AFTER_SECONDS).alias("late_snapshots"),
            F.median("delay").alias("median_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def quoted_code_changes(bronze: DataFrame) -> DataFrame:
    """Find currency codes added or removed between a base's consecutive parseable snapshots.

    A code counts as quoted even if its rate is invalid.
    """
    codes = evaluate_once(F.map_keys(rate_entries(F.col("raw_json"))))
    base_window = Window.partitionBy("base_currency").orderBy("date")
    changes = F.create_map(
        F.lit("added"),
        F.array_except("codes", "previous_codes"),
        F.lit("removed"),
        F.array_except("previous_codes", "codes"),
    )
    return (
        get_latest_pulls(bronze)
        .select(
            F.col("fetch_date").alias("date"), "base_currency", codes.alias("codes")
        )
        .filter(F.col("codes").isNotNull())
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(base_window)
                for name in ("codes", "date")
            }
        )
        .select("*", F.explode(changes).alias("change_type", "changed"))
        .withColumn("target_currency", F.explode("changed"))
        .select(*RATE_KEY, "change_type", "previous_date")
    )


def repull_audit(bronze: DataFrame) -> DataFrame:
    """Count, per base, the pulls that repeated or revised the previous pull's valid rates."""

    def compute_fingerprints(pulls: DataFrame) -> DataFrame:
        fingerprint = rates_fingerprint(snapshot_rates(F.col("raw_json")))
        return pulls.select(*SNAPSHOT_KEY, *PULL_ORDER, fingerprint.alias("content"))

    current_fingerprint = F.col("content")
    previous_fingerprint = F.col("before")
    ordered_pulls = scan(
        split_hot_keys(bronze, SNAPSHOT_KEY, PULL_ORDER, compute_fingerprints),
        SNAPSHOT_KEY,
        PULL_ORDER,
        before=last_before(current_fingerprint),
    )
    sort_key = F.struct(*PULL_ORDER)
    snapshots = ordered_pulls.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("pulls"),
        F.count_if(current_fingerprint == previous_fingerprint).alias("repeat_pulls"),
        F.count_if(current_fingerprint != previous_fingerprint).alias("revising_pulls"),
        (
            F.min_by(current_fingerprint, sort_key)
            != F.max_by(current_fingerprint, sort_key)
        ).alias("revised"),
    )
    return snapshots.groupBy("base_currency").agg(
        F.sum("pulls").alias("pulls"),
        F.count("*").alias("dates"),
        F.sum("repeat_pulls").alias("repeat_pulls"),
        F.sum("revising_pulls").alias("revising_pulls"),
        F.count_if("revised").alias("revised_dates"),
    )
