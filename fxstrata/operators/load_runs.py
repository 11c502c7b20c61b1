"""Sessionize each base currency's inserts into load runs separated by inactivity gaps."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.dates import slot_start

MAX_RUN_GAP = dt.timedelta(minutes=30)
RUN_KEY = ["base_currency", "started_at"]


def compute_run_changes(stored_runs: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return upserts for runs that `pulls` start, extend or merge, and deletes for superseded runs.

    Pulls are pre-aggregated into time slots of `MAX_RUN_GAP`, so a slot never spans two runs. The
    number of rows sorted per base is therefore bounded by the time range, not by the pull count.
    """
    slot = slot_start(F.col("inserted_at"), MAX_RUN_GAP).alias("slot")
    slots = pulls.groupBy("base_currency", slot).agg(
        F.min("inserted_at").alias("started_at"),
        F.max("inserted_at").alias("ended_at"),
        F.count("*").alias("pulls"),
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
    )
    max_gap = F.lit(MAX_RUN_GAP)
    candidate_runs = stored_runs.filter(
        F.col("ended_at") >= pulls.select(F.min("inserted_at") - max_gap).scalar()
    )

    base_window = Window.partitionBy("base_currency").orderBy("started_at", "slot")
    previous_end = F.max("ended_at").over(
        base_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("after_pause").over(
        base_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_stored = F.col("slot").isNull()
    intervals = (
        slots.unionByName(candidate_runs, allowMissingColumns=True)
        .withColumn("after_pause", F.col("started_at") > previous_end + max_gap)
        .withColumn("run", run_id)
    )

    run_window = Window.partitionBy("base_currency", "run")
    is_run_start = F.row_number().over(run_window.orderBy("started_at", "slot")) == 1
    is_superseded = is_stored & (
        F.col("started_at") > F.min("started_at").over(run_window)
    )
    has_new_pulls = F.count("slot").over(run_window) > 0
    changes = intervals.select(
        *RUN_KEY,
        F.max("ended_at").over(run_window).alias("ended_at"),
        F.sum("pulls").over(run_window).alias("pulls"),
        F.min("first_date").over(run_window).alias("first_date"),
        F.max("last_date").over(run_window).alias("last_date"),
        F.when(is_run_start & has_new_pulls, "upsert")
        .when(is_superseded, "delete")
        .alias("change_type"),
    )
    return changes.filter(F.col("change_type").isNotNull())
