"""Estimate the probability that a snapshot will be revised, using only its first pull.

The model is a hierarchy of revision rates. It starts from the overall rate and successively adds
days late, invalid entry count and base currency as grouping keys. Each level is shrunk towards its
parent, so sparse or unseen groups fall back on coarser levels and the estimates stay calibrated.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.dates import utc_date
from fxstrata.functions.payloads import rate_entries, rates_fingerprint, valid_rates
from fxstrata.schemas import PULL_ORDER, SNAPSHOT_KEY
from fxstrata.sources.scratch import materialize

# Features are capped at this value to bound the number of feature combinations.
_FEATURE_CAP = 3

# Each level's grouping columns and the prior weight of its parent, as a pseudo-count of snapshots.
_LEVELS = (
    (["days_late"], 10),
    (["days_late", "invalid_entries"], 10),
    (["days_late", "invalid_entries", "base_currency"], 100),
)


def build_first_pull_features(bronze: DataFrame) -> DataFrame:
    """Build each snapshot's first-pull features and its `revised` label.

    `revised` is true if the valid rates differ between the first and last pull.
    `invalid_entries` is -1 for a payload whose rates cannot be parsed.
    """
    days_late = F.datediff(utc_date(F.col("inserted_at")), "fetch_date")
    invalid_count = F.coalesce(
        F.array_size(F.map_keys("entries")) - F.size("rates"), F.lit(-1)
    )
    features = {
        "days_late": F.least(F.greatest(days_late, F.lit(0)), F.lit(_FEATURE_CAP)),
        "invalid_entries": F.least(invalid_count, F.lit(_FEATURE_CAP)),
    }
    sort_key = F.struct(*PULL_ORDER)
    return (
        bronze.withColumn("entries", rate_entries(F.col("raw_json")))
        .withColumn("rates", valid_rates(F.col("entries")))
        .withColumns(features | {"content": rates_fingerprint(F.col("rates"))})
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(F.min_by(name, sort_key).alias(name) for name in features),
            (F.min_by("content", sort_key) != F.max_by("content", sort_key)).alias(
                "revised"
            ),
        )
    )


def with_risk(snapshots: DataFrame, training: DataFrame) -> DataFrame:
    """Add a `risk` column to `snapshots`, estimated from `training`.

    Both inputs come from `build_first_pull_features`.
    """
    revision_count = F.count_if("revised")
    total_count = F.count("*")
    scored = snapshots.withColumn(
        "risk", training.select((revision_count + 1) / (total_count + 2)).scalar()
    )
    for group_cols, prior_weight in _LEVELS:
        group_counts = training.groupBy(*group_cols).agg(
            revision_count.alias("revisions"), total_count.alias("seen")
        )
        if "base_currency" not in group_cols:
            # Safe to broadcast: one row per combination of capped features, so at most 20 rows.
            group_counts = F.broadcast(group_counts)
        smoothed_risk = (F.zeroifnull("revisions") + F.col("risk") * prior_weight) / (
            F.zeroifnull("seen") + prior_weight
        )
        scored = scored.join(group_counts, group_cols, "left").withColumn(
            "risk", smoothed_risk
        )
        scored = scored.drop("revisions", "seen")
    return scored


def backtest(bronze: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on dates before `cutoff` and return each remaining snapshot's risk and outcome."""
    snapshots = materialize(build_first_pull_features(bronze))
    is_training = F.col("fetch_date") < F.lit(cutoff)
    scored = with_risk(snapshots.filter(~is_training), snapshots.filter(is_training))
    return scored.select(*SNAPSHOT_KEY, "revised", "risk")
