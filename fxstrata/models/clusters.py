"""Unsupervised clustering of currency pairs, e.g. into pegged, stable, volatile and trending."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.models.features import MIN_OBSERVATIONS, clipped_changes
from fxstrata.schemas import PAIR
from fxstrata.sources.scratch import materialize

FEATURE_COLUMNS = ["mean_change", "change_stddev", "flat_share"]

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_EPSILON = 1e-12


def compute_pair_features(
    silver: DataFrame, min_changes: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute the mean, standard deviation and share of zeros of each pair's clipped changes."""
    features = (
        clipped_changes(silver)
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("changes"),
            F.avg("change").alias("mean_change"),
            F.stddev_samp("change").alias("change_stddev"),
            F.avg((F.col("change") == 0).cast("double")).alias("flat_share"),
        )
    )
    return features.filter(F.col("changes") >= min_changes).drop("changes")


def cluster_pairs(silver: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Run k-means on the standardized features. `cluster_id` is ordered by ascending volatility."""
    features = materialize(compute_pair_features(silver))
    means, stddevs = features.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev if stddev and stddev > _EPSILON else None
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
    if all(column is None for column in standardized):
        return features.withColumn("cluster_id", F.lit(0))

    feature_array = F.array(
        *(F.lit(0.0) if column is None else column for column in standardized)
    )
    training_df = features.withColumn("features", array_to_vector(feature_array))
    model = KMeans(k=num_clusters, seed=seed, maxIter=300, tol=1e-5).fit(training_df)
    volatilities = [
        center[FEATURE_COLUMNS.index("change_stddev")]
        for center in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(volatilities)), key=volatilities.__getitem__)
    cluster_id = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(training_df).select(
        *features.columns, cluster_id.alias("cluster_id")
    )
