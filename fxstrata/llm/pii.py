"""PII detection using weak supervision. The corpus is processed with Spark SQL functions only.

Labelers vote on every candidate span without ground truth labels. Expectation-maximisation (EM)
alternates between estimating which candidates are PII and using those estimates to update the
labeler reliabilities and feature weights. The result is a linear classifier over votes, PII type
and shape features.

Candidates with the same type, votes and shape features are equivalent, so Spark aggregates them
and the model is fitted on the counts: at most 8 x 3^4 x 2^5 rows regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.logistic import fit_logistic, sigmoid
from fxstrata.llm.pii_labelers import (
    PII_TYPES,
    LABELERS,
    SHAPE_FEATURES,
    PiiType,
    extract_shape_features,
    labeler_votes,
)
from fxstrata.llm.rows import text_or_empty
from fxstrata.llm.spans import sort_and_prune_spans, find_matches, redact, make_span

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20

# Clip reliabilities so that no labeler is treated as uninformative or always correct.
RELIABILITY_RANGE = (0.55, 0.98)

# Cap the log odds contributed by type and shape features so that they only decide close votes.
MAX_SHAPE_LOG_ODDS = 1.0

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class SpanClassifier:
    """Linear model: `reliabilities` for `LABELERS`, `weights` for `PII_TYPES + SHAPE_FEATURES`."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, rank: int, candidate: Column) -> Column:
        """Return the probability that a candidate of type `PII_TYPES[rank]` is PII."""
        vote_weights = _log_odds(np.array(self.reliabilities)).tolist()
        vote_logit = sum(
            candidate["votes"][i] * weight for i, weight in enumerate(vote_weights)
        )
        shape_logit = self.weights[rank] + sum(
            candidate["shapes"][i] * weight
            for i, weight in enumerate(self.weights[len(PII_TYPES) :])
        )
        limit = F.lit(MAX_SHAPE_LOG_ODDS)
        return 1 / (
            1 + F.exp(-vote_logit - F.greatest(F.least(shape_logit, limit), -limit))
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidates in `docs`, or return the priors if there are none."""
    candidates = F.concat(
        *(_score_candidates(text_or_empty(), rank) for rank in range(len(PII_TYPES)))
    )
    pattern_counts = (
        docs.select(F.inline(candidates))
        .groupBy("rank", "votes", "shapes")
        .count()
        .collect()
    )
    ranks, votes, shapes, counts = list(zip(*sorted(pattern_counts))) or [()] * 4
    one_hot_types = np.eye(len(PII_TYPES))[list(ranks)]
    return fit_em(
        votes=np.reshape(votes, (-1, len(LABELERS))),
        features=np.hstack(
            [one_hot_types, np.reshape(shapes, (-1, len(SHAPE_FEATURES)))]
        ),
        counts=np.array(counts, dtype=float),
    )


def fit_em(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit a classifier with EM on `votes` and `features`, weighting each row by `counts`."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        shape_logits = np.clip(
            features @ weights, -MAX_SHAPE_LOG_ODDS, MAX_SHAPE_LOG_ODDS
        )
        pii_probs = sigmoid(shape_logits + votes @ _log_odds(reliabilities))

        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        accuracy = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        prev_params = np.concatenate([reliabilities, weights])
        reliabilities = np.clip(accuracy, *RELIABILITY_RANGE)
        weights = fit_logistic(
            features, pii_probs, counts, ridge=PRIOR_VOTES, start=weights
        )
        if np.allclose(
            prev_params, np.concatenate([reliabilities, weights]), rtol=0, atol=1e-6
        ):
            break
    return SpanClassifier(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def scan_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` detected in its `text`.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    always reported, with `by_rule` set. A candidate of any other type is reported if it has at
    least one positive vote, its `score` exceeds `threshold` and no other span covers it. If no
    `classifier` is given, one is fitted on `docs`.

    Null or empty text yields no spans. Texts are not truncated. Null and duplicate ids are
    preserved, and each duplicate row counts towards the fit. Other columns are ignored.
    """
    spans = pii_spans(
        text_or_empty(), classifier or fit_span_classifier(docs), threshold
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    marker: str = "[PII]",
) -> DataFrame:
    """Replace the spans that `scan_pii` detects in `docs` with `marker`. Null texts stay null."""
    spans = pii_spans(
        text_or_empty(), classifier or fit_span_classifier(docs), threshold
    )
    return redact(docs, spans, marker)


def pii_spans(
    text: Column, classifier: SpanClassifier, threshold: float = 0.5
) -> Column:
    """Return the PII spans for any text column, using the same rules as `scan_pii`."""

    def find_spans(rank: int, pii_type: PiiType) -> Column:
        def is_accepted(candidate: Column) -> Column:
            if pii_type.by_rule:
                return candidate["votes"][LABELERS.index("format")] > 0
            above_threshold = classifier.probability(rank, candidate) > threshold
            return F.array_contains(candidate["votes"], 1) & above_threshold

        def to_scored_span(candidate: Column) -> Column:
            score = classifier.probability(rank, candidate)
            return make_span(
                candidate, rank, pii_type.name, F.lit(pii_type.by_rule), score
            )

        return F.transform(
            F.filter(_score_candidates(text, rank), is_accepted), to_scored_span
        )

    return sort_and_prune_spans(
        *(find_spans(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES))
    )


def _score_candidates(text: Column, rank: int) -> Column:
    def build_candidate(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(rank).alias("rank"),
            labeler_votes(PII_TYPES[rank], match).alias("votes"),
            extract_shape_features(match).alias("shapes"),
        )

    return F.transform(find_matches(text, PII_TYPES[rank].pattern), build_candidate)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
