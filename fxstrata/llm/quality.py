"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic model uses content features and another uses page metadata. In each round, both score
every unlabelled document, and each model's confident predictions become pseudo-labels for the
other. A holdout set is used to calibrate and weight the views, then included in the final fit.

Texts are scanned once to build a feature table that also holds the labels. Only bounded samples of
labelled and pseudo-labelled rows are collected to the driver for fitting.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.logistic import fit_logistic
from fxstrata.llm.quality_features import VIEWS, extract_features, unpack_features
from fxstrata.llm.rows import broadcast_if_small, exclude_documents
from fxstrata.operators.ordering import latest_rows
from fxstrata.sources.scratch import run_with_scratch_cleanup, materialize

# Every Nth labelled row of each class is held out for calibration.
HOLD_OUT_EVERY = 4

# Prevents standardisation from amplifying near-constant features.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class LinearModel:
    """Linear log-odds model that clips each feature to the range [`low`, `high`]."""

    weights: np.ndarray
    intercept: float
    low: np.ndarray | float = -np.inf
    high: np.ndarray | float = np.inf

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> "LinearModel":
        """Fit an L2-regularised logistic regression that clips inputs to the training range."""
        mean = features.mean(axis=0)
        stddev = features.std(axis=0) + _MIN_STDDEV
        design_matrix = np.column_stack(
            [(features - mean) / stddev, np.ones(len(features))]
        )
        *coefs, intercept = fit_logistic(
            design_matrix, targets.astype(float), weights, ridge=1.0
        )
        bounds = features.min(axis=0), features.max(axis=0)
        return cls(coefs / stddev, intercept - mean / stddev @ coefs, *bounds)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features, self.low, self.high) @ self.weights + self.intercept

    def then(self, calibrator: "LinearModel") -> "LinearModel":
        """Return a copy with the slope and intercept of `calibrator` applied to its log odds."""
        (slope,) = calibrator.weights
        intercept = slope * self.intercept + calibrator.intercept
        return replace(self, weights=slope * self.weights, intercept=intercept)


@dataclass(frozen=True)
class CoTraining:
    """Scores documents (`doc_id`, `text`, `source`, `lang`) given `labels` (`doc_id`, `quality`).

    Training uses up to `max_labelled` labelled rows, sampled by hash. In round n of `exchanges`,
    each view pseudo-labels the unlabelled rows on which it reaches `confidence`. Up to n x
    `pseudo_labels` rows per class, also sampled by hash, are added to the other view's training
    set with a weight of `pseudo_weight` relative to a real label.

    Null, empty or blank text scores 0. A null or missing source or language is treated as its own
    category. Null labels are ignored. Conflicting labels for an id are resolved by majority vote,
    and ties are left unlabelled. If either class has fewer than `HOLD_OUT_EVERY` examples, no model
    is trained and all non-blank texts score 0.5. Texts are not truncated, null and duplicate ids
    are preserved, and other columns are ignored.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.9
    pseudo_weight: float = 0.5

    def score(
        self, docs: DataFrame, labels: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per input row with `doc_id`, `score` (probability of good quality), `kept`
        (`score >= threshold`), `content_score`, `metadata_score` and the `document` key.
        """

        def fit_and_score() -> DataFrame:
            majority_labels = broadcast_if_small(_resolve_majority_labels(labels))
            join_condition = F.expr("document.doc_id = doc_id")
            features_df = materialize(
                extract_features(docs)
                .join(majority_labels, join_condition, "left")
                .drop("doc_id")
            )
            scored_df = _score_documents(
                features_df, *self._fit(features_df.filter("NOT blank"))
            )
            is_kept = (F.col("score") >= threshold).alias("kept")
            view_score_cols = (f"{view}_score" for view in VIEWS)
            return scored_df.select(
                "document.doc_id", "score", is_kept, *view_score_cols, "document"
            )

        return run_with_scratch_cleanup(docs.sparkSession, fit_and_score)

    def drop_rejected(
        self, docs: DataFrame, labels: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
        return exclude_documents(
            docs, self.score(docs, labels, threshold).filter("NOT kept")
        )

    def _fit(
        self, described: DataFrame
    ) -> tuple[dict[str, LinearModel] | None, LinearModel]:
        """Fit a calibrated model per view and a model that combines their log odds."""
        labelled_df = described.withColumn("labelled", F.isnotnull("good")).filter(
            "labelled"
        )
        sample = _collect_stratified_sample(
            labelled_df, labelled_df.groupBy("labelled").count(), self.max_labelled
        )
        targets = sample["good"].to_numpy()
        if min(targets.sum(), (~targets).sum()) < HOLD_OUT_EVERY:
            return None, LinearModel(np.zeros(len(VIEWS)), 0.0)

        is_holdout = (
            np.where(targets, np.cumsum(targets), np.cumsum(~targets)) % HOLD_OUT_EVERY
            == 0
        )
        train_set = sample.filter(~is_holdout)
        unlabelled_df = described.filter("good IS NULL")
        pseudo_labelled = None
        for iteration in range(1, self.exchanges + 1):
            models = self._fit_views(train_set, pseudo_labelled)
            pseudo_labelled = self._confident(
                unlabelled_df, models, iteration * self.pseudo_labels
            )
        calibrators, combiner = _fit_calibration(
            self._fit_views(train_set, pseudo_labelled), sample.filter(is_holdout)
        )
        final_models = self._fit_views(sample, pseudo_labelled)
        return {
            view: final_models[view].then(calibrators[view]) for view in VIEWS
        }, combiner

    def _fit_views(
        self, labelled: pa.Table, pseudo_labelled: pa.Table | None
    ) -> dict[str, LinearModel]:
        """Fit each view on the `labelled` rows and the rows pseudo-labelled by the other view."""

        def fit_view(view: str) -> LinearModel:
            tables = (
                [labelled, pseudo_labelled.filter(pc.field("teacher") != view)]
                if pseudo_labelled
                else [labelled]
            )
            packed = pa.concat_arrays(
                [chunk for table in tables for chunk in table[view].chunks]
            )
            targets = np.concatenate([table["good"].to_numpy() for table in tables])
            weights = np.where(
                np.arange(len(targets)) < len(labelled), 1.0, self.pseudo_weight
            )
            return LinearModel.fit(unpack_features(packed), targets, weights)

        return {view: fit_view(view) for view in VIEWS}

    def _confident(
        self, df: DataFrame, models: dict[str, LinearModel], limit: int
    ) -> pa.Table:
        """Collect up to `limit` confident pseudo-labels from `df` per `teacher` view and class.

        When the views disagree, only the more confident one can supply the label. Otherwise they
        would just swap predictions.
        """
        log_odds = {view: F.col(f"{view}_odds") for view in VIEWS}
        log_odds_map = F.map_from_arrays(
            F.lit(list(log_odds)), F.array(*log_odds.values())
        )

        def assign_pseudo_labels(
            features_df: DataFrame, keep_views: bool = True
        ) -> DataFrame:
            return (
                _with_log_odds(
                    features_df.select("document", *VIEWS), models, keep_views
                )
                .select("*", F.explode(log_odds_map).alias("teacher", "odds"))
                .withColumn("good", sum(log_odds.values()) > 0)
                .filter(_sigmoid(F.expr("if(good, odds, -odds)")) >= self.confidence)
            )

        counts = (
            assign_pseudo_labels(df, keep_views=False)
            .groupBy("teacher", "good")
            .count()
        )
        return _collect_stratified_sample(df, counts, limit, assign_pseudo_labels)


def _collect_stratified_sample(
    df: DataFrame,
    counts: DataFrame,
    size: int,
    stratify: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> pa.Table:
    """Collect up to `size` rows per stratum. `counts` is a small table of each stratum's `count`.

    Rows are pre-filtered by hash so that `stratify` and the shuffle only process eligible rows.
    """
    strata_cols = counts.drop("count").columns
    counts_table = counts.toArrow()
    key = F.col("document.fingerprint")
    predicates = (
        F.pmod(key, F.lit(count)) < size for count in counts_table["count"].to_pylist()
    )
    candidates = stratify(df.filter(reduce(or_, predicates, F.lit(False)))).withColumn(
        "key", key
    )
    counts_df = df.sparkSession.createDataFrame(counts_table, counts.schema)
    sampled_df = candidates.join(F.broadcast(counts_df), strata_cols).filter(
        F.pmod("key", "count") < size
    )
    return (
        latest_rows(sampled_df, strata_cols, ["key"], size)
        .drop("document")
        .toArrow()
        .sort_by("key")
    )


def _resolve_majority_labels(labels: DataFrame) -> DataFrame:
    votes = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("share")
    )
    return materialize(
        votes.filter("share != 0.5").select("doc_id", F.expr("share > 0.5 AS good"))
    )


def _fit_calibration(
    models: dict[str, LinearModel], holdout: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Fit Platt scaling for each view and a model that combines the calibrated log odds."""
    targets = holdout["good"].to_numpy()
    weights = np.ones(len(holdout))
    calibrators, log_odds = {}, []
    for view in VIEWS:
        features = unpack_features(holdout[view].combine_chunks())
        calibrators[view] = LinearModel.fit(
            models[view].log_odds(features)[:, None], targets, weights
        )
        log_odds.append(models[view].then(calibrators[view]).log_odds(features))
    return calibrators, LinearModel.fit(np.column_stack(log_odds), targets, weights)


def _with_log_odds(
    described: DataFrame,
    models: dict[str, LinearModel] | None,
    keep_views: bool = False,
) -> DataFrame:
    """Add each view's log odds as a `<view>_odds` column, set to 0 if there are no `models`."""
    drop_cols = [] if keep_views else list(VIEWS)
    default_df = described.withColumns(
        {f"{view}_odds": F.lit(0.0) for view in VIEWS}
    ).drop(*drop_cols)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for view in VIEWS:
                log_odds = models[view].log_odds(unpack_features(batch[view]))
                batch = batch.append_column(f"{view}_odds", pa.array(log_odds))
            yield batch.drop_columns(drop_cols)

    return (
        described.mapInArrow(score_batches, default_df.schema) if models else default_df
    )


def _score_documents(
    described: DataFrame, models: dict[str, LinearModel] | None, combiner: LinearModel
) -> DataFrame:
    log_odds = {f"{view}_score": F.col(f"{view}_odds") for view in VIEWS}
    weighted = (
        logit * float(weight)
        for logit, weight in zip(log_odds.values(), combiner.weights)
    )
    combined = sum(weighted, F.lit(float(combiner.intercept)))
    return _with_log_odds(described, models).withColumns(
        {
            name: F.when(F.col("blank"), 0.0).otherwise(_sigmoid(logit))
            for name, logit in (log_odds | {"score": combined}).items()
        }
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
